-- uses: map_races_to_tracks, roster_teams, lap_time_meanings
SELECT qualify_id, series_id, season, race_id, driver_id, roster_team AS team, track,
       quali_pos::VARCHAR AS position_text,
       (coalesce(q2, '') NOT IN ('', '\N'))::INTEGER AS participated_q2,
       (coalesce(q3, '') NOT IN ('', '\N'))::INTEGER AS participated_q3,
       a.lap_sec AS q1_time_sec, b.lap_sec AS q2_time_sec, c.lap_sec AS q3_time_sec
FROM keyed_qualifying
JOIN map_races_to_tracks USING (race_id)
ANTI JOIN (SELECT series_id, season FROM named_qualifying WHERE session_type = 'race') USING (series_id, season)
LEFT JOIN roster_teams USING (series_id, season, driver_id)
LEFT JOIN lap_time_meanings a ON a.lap_text = q1
LEFT JOIN lap_time_meanings b ON b.lap_text = q2
LEFT JOIN lap_time_meanings c ON c.lap_text = q3
