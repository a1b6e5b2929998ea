SELECT source_table, series_id, season, session_type, count(*) AS loaded_rows,
       count(DISTINCT line_no) AS row_count, count(DISTINCT track) AS track_count,
       (row_count % 20)::INTEGER AS remainder, if(remainder = 0, NULL, row_count // 20) AS incomplete_block
FROM (
    SELECT 'named_results' AS source_table, * FROM named_results
    UNION ALL BY NAME
    SELECT 'named_qualifying' AS source_table, * FROM named_qualifying
)
GROUP BY source_table, series_id, season, session_type
