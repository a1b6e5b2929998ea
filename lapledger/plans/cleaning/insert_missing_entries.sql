-- uses: result_lines
WITH lines AS (
    SELECT * FROM result_lines WHERE session_type = 'race'
), completed AS (
    SELECT series_id, season, line_no, false AS inserted, track, position_text, driver_name, grid, outcome
    FROM lines
    UNION ALL BY NAME
    SELECT series_id, season, line_no, true AS inserted, track, position_text, driver_name, correction_id
    FROM corrections
    SEMI JOIN lines USING (series_id, season)
    WHERE fix_kind = 'insert' AND line_no IS NOT NULL
)
SELECT series_id, season,
       row_number() OVER (PARTITION BY series_id, season ORDER BY line_no, inserted DESC, correction_id) - 1 AS row_ord,
       inserted, track, position_text, driver_name, grid, outcome
FROM completed
