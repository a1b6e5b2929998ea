-- uses: qualifying_lines, lap_time_meanings
WITH times AS (
    SELECT *, unnest(['q1', 'q2', 'q3']) AS segment, unnest([q1, q2, q3]) AS lap_text
    FROM qualifying_lines
    WHERE track IS NOT NULL
)
SELECT series_id, season, session_type, line_no, track, segment, lap_text, lap_sec,
       median(lap_sec) OVER (PARTITION BY series_id, season, session_type, track) AS median_sec
FROM times
JOIN lap_time_meanings USING (lap_text)
QUALIFY lap_sec > 1.5 * median_sec OR 1.5 * lap_sec < median_sec
