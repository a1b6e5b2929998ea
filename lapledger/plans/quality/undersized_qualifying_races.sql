WITH absent AS (
    SELECT race_id, driver_id FROM keyed_results WHERE session_type = 'race'
    EXCEPT SELECT race_id, driver_id FROM keyed_qualifying
)
SELECT race_id, count(*) AS row_count, count(DISTINCT driver_id) AS driver_count,
       (SELECT count(*) FROM absent a WHERE a.race_id = q.race_id) AS absent_drivers
FROM keyed_qualifying q
GROUP BY race_id
HAVING count(*) < 20
