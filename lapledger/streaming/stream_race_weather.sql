-- uses: flagged_races
SELECT race_id, payload_id, rain, sunny FROM flagged_races
