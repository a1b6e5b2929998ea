-- uses: build_season_rosters, name_keys, driver_keys
WITH known AS (
    SELECT driver_id, forename || ' ' || surname AS full_name, 'existing' AS origin
    FROM drivers
    UNION ALL
    SELECT driver_id, first(driver_name ORDER BY correction_id), 'correction'
    FROM corrections
    WHERE fix_kind = 'driver_id' AND driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers)
    GROUP BY driver_id
), newcomers AS (
    SELECT ascii_key, min(driver_name) AS full_name
    FROM build_season_rosters
    JOIN name_keys ON name = driver_name
    WHERE driver_id IS NULL AND ascii_key <> '' AND ascii_key NOT IN (SELECT ascii_key FROM driver_keys)
    GROUP BY ascii_key
)
SELECT * FROM known
UNION ALL
SELECT (SELECT coalesce(max(driver_id), 0) FROM known) + row_number() OVER (ORDER BY ascii_key), full_name, 'new'
FROM newcomers
