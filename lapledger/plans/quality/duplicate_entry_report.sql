WITH entries AS (
    SELECT session_type AS dataset, * EXCLUDE (result_id) FROM keyed_results
    UNION ALL BY NAME
    SELECT 'qualifying' AS dataset, * EXCLUDE (qualify_id) FROM keyed_qualifying
)
SELECT dataset, race_id, driver_id, count(*) - 1 AS extra_rows, count(DISTINCT entries) AS version_count,
       version_count > 1 AS conflicting
FROM entries
GROUP BY dataset, race_id, driver_id
HAVING count(*) > 1
