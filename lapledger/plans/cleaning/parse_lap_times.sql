-- uses: qualifying_lines, lap_time_meanings
SELECT series_id, season, session_type, line_no,
       (coalesce(q2, '') NOT IN ('', '\N'))::INTEGER AS participated_q2,
       (coalesce(q3, '') NOT IN ('', '\N'))::INTEGER AS participated_q3,
       a.lap_sec AS q1_time_sec, b.lap_sec AS q2_time_sec, c.lap_sec AS q3_time_sec,
       (a.suspect IS TRUE)::INTEGER + (b.suspect IS TRUE)::INTEGER + (c.suspect IS TRUE)::INTEGER AS suspect_times
FROM qualifying_lines
LEFT JOIN lap_time_meanings a ON a.lap_text = q1
LEFT JOIN lap_time_meanings b ON b.lap_text = q2
LEFT JOIN lap_time_meanings c ON c.lap_text = q3
