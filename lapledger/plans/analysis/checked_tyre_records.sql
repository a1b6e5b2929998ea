-- The entries that drove a lap in a season with tyre stints, each with its stints in order and their first fault.
-- uses: race_entries
WITH stints AS (
    SELECT * REPLACE (upper(regexp_replace(compound, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS compound)
    FROM tyre_stints
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stint_no ORDER BY stint_id DESC) = 1
), records AS (
    SELECT race_id, driver_id, count(*) AS stints, list(stint_no ORDER BY stint_no) AS numbers,
           list(compound ORDER BY stint_no) AS compounds, list(last_lap ORDER BY stint_no) AS last_laps,
           bool_and(coalesce(first_lap = lap_before + 1 AND last_lap >= first_lap, false)) AS seamless,
           bool_and(coalesce(compound, '') IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')) AS known
    FROM (SELECT *, lag(last_lap, 1, 0) OVER (PARTITION BY race_id, driver_id ORDER BY stint_no) AS lap_before FROM stints)
    GROUP BY ALL
)
SELECT *, CASE WHEN stints IS NULL THEN 'no_stints'
               WHEN numbers != range(1, stints + 1) OR stints > 30 THEN 'misnumbered_stints'
               WHEN NOT seamless THEN 'broken_laps'
               WHEN last_laps[-1] != laps THEN 'wrong_distance'
               WHEN NOT known THEN 'unknown_compound' END AS fault
FROM race_entries LEFT JOIN records USING (race_id, driver_id)
WHERE laps > 0
QUALIFY count(stints) OVER (PARTITION BY season) > 0
