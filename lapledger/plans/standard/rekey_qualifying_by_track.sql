-- uses: build_race_results, qualifying_lines
WITH openings AS (
    SELECT series_id, season, track, race_id, row_ord
    FROM build_race_results
    WHERE race_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY row_ord) = 1
), pointers AS (
    SELECT series_id, season, track, arg_max(race_id, row_ord) AS race_id FROM openings GROUP BY ALL
)
SELECT series_id, season, line_no, track, race_id
FROM qualifying_lines
LEFT JOIN pointers USING (series_id, season, track)
WHERE session_type = 'race'
