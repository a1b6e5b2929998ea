-- The lines of both named tables, each with the number of its run of equal tracks.
-- uses: result_lines, qualifying_lines
WITH lines AS (
    SELECT 'named_results' AS source_table, * FROM result_lines
    UNION ALL BY NAME
    SELECT 'named_qualifying' AS source_table, * FROM qualifying_lines
), marked AS (
    SELECT source_table, series_id, season, session_type, line_no, row_ord, track,
           row_ord > 0 AND track IS DISTINCT FROM lag(track) OVER (
               PARTITION BY source_table, series_id, season, session_type ORDER BY row_ord
           ) AS changed
    FROM lines
)
SELECT *, count(*) FILTER (changed) OVER (
    PARTITION BY source_table, series_id, season, session_type ORDER BY row_ord
) AS run_no
FROM marked
