-- uses: result_lines, outcome_meanings
SELECT series_id, season, session_type, line_no, position_text, outcome,
       CASE WHEN position_text IS NULL THEN 'no_position'
            WHEN position_text IN ('NC', 'DQ') AND finished = 1 THEN 'unclassified_finisher'
            WHEN regexp_full_match(position_text, '[0-9]+') AND finished = 0 THEN 'classified_non_finisher' END AS issue
FROM result_lines
JOIN outcome_meanings ON outcome_text = coalesce(outcome, '')
WHERE issue IS NOT NULL
