-- uses: result_lines, resolved_names, outcome_meanings
SELECT series_id, season, session_type, line_no, published_at, driver_id, finished, dnf, laps_down, time_gap_sec
FROM result_lines
LEFT JOIN resolved_names USING (driver_name)
JOIN outcome_meanings ON outcome_text = coalesce(outcome, '')
