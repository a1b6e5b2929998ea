-- uses: session_rows, build_race_weather
SELECT dataset, s.series_id, s.season, race_id, driver_id, position_text, rain, sunny
FROM session_rows s
LEFT JOIN build_race_weather USING (race_id)
