-- The rows of all four session tables.
-- uses: build_race_results, build_sprint_results, backfill_sprint_results
-- uses: build_race_qualifying, backfill_race_qualifying, build_sprint_qualifying
SELECT 'race_results' AS dataset, * FROM build_race_results
UNION ALL BY NAME SELECT 'sprint_results' AS dataset, * FROM build_sprint_results
UNION ALL BY NAME SELECT 'sprint_results' AS dataset, * FROM backfill_sprint_results
UNION ALL BY NAME SELECT 'race_qualifying' AS dataset, * FROM build_race_qualifying
UNION ALL BY NAME SELECT 'race_qualifying' AS dataset, * FROM backfill_race_qualifying
UNION ALL BY NAME SELECT 'sprint_qualifying' AS dataset, * FROM build_sprint_qualifying
