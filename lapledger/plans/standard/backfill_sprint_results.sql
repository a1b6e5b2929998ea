-- uses: clean_keyed_sprints, roster_teams, map_races_to_tracks, outcome_meanings
SELECT result_id, series_id, season, race_id, driver_id, forename || ' ' || surname AS driver_name,
       roster_team AS team, track, position_order::VARCHAR AS position_text, grid,
       finished, dnf, laps_down, time_gap_sec
FROM clean_keyed_sprints
ANTI JOIN (SELECT series_id, season FROM named_results WHERE session_type = 'sprint') USING (series_id, season)
LEFT JOIN drivers USING (driver_id)
LEFT JOIN roster_teams USING (series_id, season, driver_id)
LEFT JOIN map_races_to_tracks USING (series_id, season, race_id)
JOIN outcome_meanings ON outcome_text = coalesce(time_text, '')
WHERE season IS NOT NULL
