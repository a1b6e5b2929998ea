-- uses: delivered_records
SELECT file_id, row_ord, series_id, season, session_type,
       track, position_text, car_no, driver_name, team, q1, q2, q3, laps
FROM delivered_records
WHERE file_kind = 'qualifying'
