-- uses: result_lines
SELECT series_id, season, session_type, line_no, nullif(track, '') AS track,
       nullif(position_text, '') AS position_text, car_no, nullif(driver_name, '') AS driver_name,
       nullif(team, '') AS team, grid, laps, nullif(outcome, '') AS outcome, points,
       nullif(fastest_lap, '') AS fastest_lap
FROM result_lines
