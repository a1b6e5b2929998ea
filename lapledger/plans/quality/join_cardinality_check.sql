SELECT series_id, season, count(DISTINCT result_id) AS rows_before, count(*) AS rows_after,
       count(*) - count(qualify_id) AS unmatched_rows, rows_after = rows_before AS preserved
FROM keyed_results
JOIN races USING (race_id)
LEFT JOIN keyed_qualifying USING (race_id, driver_id)
WHERE session_type = 'race'
GROUP BY series_id, season
