-- uses: lines_in_runs
SELECT source_table, series_id, season, session_type, run_no, track,
       min(row_ord) AS start_ord, max(row_ord) AS end_ord, count(*) AS run_size, count(*) <> 20 AS irregular
FROM lines_in_runs
GROUP BY ALL
