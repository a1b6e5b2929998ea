-- uses: result_lines, outcome_meanings
SELECT series_id, season, session_type, line_no, finished, dnf, laps_down, time_gap_sec, corrected_gap_sec
FROM result_lines
JOIN outcome_meanings ON outcome_text = coalesce(outcome, '')
