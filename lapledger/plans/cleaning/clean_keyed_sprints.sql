SELECT result_id, race_id, series_id, season, driver_id, grid, position_order, points,
       nullif(time_text, '\N') AS time_text
FROM keyed_results k
LEFT JOIN races USING (race_id)
WHERE session_type = 'sprint'
  AND NOT EXISTS (SELECT 1 FROM corrections c WHERE c.fix_kind = 'withdraw' AND c.result_id = k.result_id)
