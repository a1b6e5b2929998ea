-- uses: track_name_mismatches, race_tracks, name_keys
SELECT track_label AS track_key, race_label AS race_key, count(*) AS votes,
       (sum(count(*)) OVER (PARTITION BY track_label))::BIGINT AS mismatches
FROM track_name_mismatches
JOIN race_tracks USING (race_id)
JOIN name_keys ON name = track
WHERE track_label = ascii_key
GROUP BY track_label, race_label
QUALIFY row_number() OVER (PARTITION BY track_label ORDER BY votes DESC, race_label) = 1
