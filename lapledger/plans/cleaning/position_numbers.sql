-- The whole number of each position text in the sources that spells one.
WITH texts AS (
    SELECT position_text FROM named_results
    UNION SELECT position_text FROM named_qualifying
    UNION SELECT position_text FROM corrections
    UNION SELECT quali_pos::VARCHAR FROM keyed_qualifying
)
SELECT position_text,
       try_cast(regexp_extract(position_text, '^[\s\pZ]*([+-]?[0-9]+)(\.0*)?[\s\pZ]*$', 1) AS INTEGER) AS position_no
FROM texts
