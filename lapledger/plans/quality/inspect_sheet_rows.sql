-- uses: result_lines
SELECT series_id, season, session_type, row_ord, row_ord < 5 AS in_head,
       row_number() OVER (PARTITION BY series_id, season, session_type ORDER BY row_ord DESC) <= 5 AS in_tail,
       row_ord BETWEEN 40 AND 58 AS in_slice, track, position_text, driver_name
FROM result_lines
QUALIFY in_head OR in_tail OR in_slice
