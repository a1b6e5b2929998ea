SELECT driver_id, driver_ref, nullif(driver_code, '\N') AS driver_code, forename, surname, count(*) AS result_rows
FROM keyed_results
JOIN races USING (race_id)
JOIN drivers USING (driver_id)
WHERE session_type = 'race' AND season BETWEEN 2018 AND 2025
GROUP BY ALL
