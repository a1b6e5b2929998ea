-- uses: race_tracks, name_keys
SELECT race_id, series_id, season,
       coalesce(race_alias.race_key, r.ascii_key) AS race_label,
       coalesce(track_alias.race_key, t.ascii_key) AS track_label
FROM race_tracks
JOIN name_keys r ON r.name = regexp_replace(race_name, 'grand prix', '', 'gi')
JOIN name_keys t ON t.name = track
LEFT JOIN track_aliases race_alias ON race_alias.track_key = r.ascii_key
LEFT JOIN track_aliases track_alias ON track_alias.track_key = t.ascii_key
WHERE race_label <> track_label
