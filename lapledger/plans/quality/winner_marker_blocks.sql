-- uses: result_lines
WITH blocks AS (
    SELECT *, count(*) FILTER (position_text = '1') OVER (
        PARTITION BY series_id, season, session_type ORDER BY row_ord
    ) - 1 AS block_no
    FROM result_lines
)
SELECT series_id, season, session_type, block_no, min(row_ord) AS start_ord, count(*) AS block_size,
       first(track ORDER BY row_ord) AS first_track, count(DISTINCT track) AS track_count
FROM blocks
WHERE block_no >= 0
GROUP BY ALL
