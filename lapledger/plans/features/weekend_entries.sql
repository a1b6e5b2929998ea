-- The last version of each race and sprint result in a listed race.
SELECT k.*, series_id, season, round_no, circuit_id, coalesce(finish_pos, 21) AS finish
FROM keyed_results k
JOIN races USING (race_id)
QUALIFY row_number() OVER (PARTITION BY race_id, session_type, driver_id ORDER BY result_id DESC) = 1
