-- Every race with its place in its season and the length of that season.
SELECT race_id, series_id, season, round_no, race_name,
       row_number() OVER (PARTITION BY series_id, season ORDER BY round_no, race_id) - 1 AS season_ord,
       count(*) OVER (PARTITION BY series_id, season) AS race_count
FROM races
