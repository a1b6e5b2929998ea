-- uses: flagged_races
SELECT race_id, series_id, season, race_name, rain, sunny, null_samples
FROM races
LEFT JOIN flagged_races USING (race_id)
WHERE season >= 2019
