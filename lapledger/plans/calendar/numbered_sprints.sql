-- Every race that has a sprint, with its place among the sprints of its season and their number.
SELECT race_id, series_id, season,
       row_number() OVER (PARTITION BY series_id, season ORDER BY race_id) - 1 AS season_ord,
       count(*) OVER (PARTITION BY series_id, season) AS race_count
FROM races
WHERE race_id IN (SELECT race_id FROM keyed_results WHERE session_type = 'sprint')
