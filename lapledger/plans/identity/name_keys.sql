-- The match keys of every name in the sources. DuckDB has no NFKD, so beyond accents this spells
-- out only the no-break space and the Latin ligatures.
-- uses: delivered_records
WITH names AS (
    SELECT driver_name AS name FROM named_results
    UNION SELECT driver_name FROM named_qualifying
    UNION SELECT driver_name FROM season_drivers
    UNION SELECT driver_name FROM corrections
    UNION SELECT driver_name FROM delivered_records
    UNION SELECT forename || ' ' || surname FROM drivers
    UNION SELECT track FROM named_results
    UNION SELECT regexp_replace(race_name, 'grand prix', '', 'gi') FROM races
), light AS (
    SELECT name, regexp_replace(lower(name), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS light_key
    FROM names
    WHERE name IS NOT NULL
)
SELECT name, light_key,
       strip_accents(replace(replace(replace(light_key, chr(160), ' '), 'ﬁ', 'fi'), 'ﬂ', 'fl')) AS folded_key,
       regexp_replace(folded_key, '[^\x00-\x7F]', '', 'g') AS ascii_key
FROM light
