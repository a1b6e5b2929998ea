-- uses: ingest_result_files, newest_deliveries, result_lines
WITH delivered AS (
    SELECT * FROM ingest_result_files SEMI JOIN newest_deliveries USING (file_id)
)
SELECT series_id, season, session_type, row_ord, file_id,
       track, position_text, car_no, driver_name, team, grid, laps, outcome, points
FROM (
    SELECT * FROM delivered
    UNION ALL BY NAME
    SELECT * FROM result_lines ANTI JOIN delivered USING (series_id, season, session_type)
)
