-- Every race with the track at the same place in its season's sheet, if both lists are equally long.
-- uses: numbered_races
WITH tracks AS (
    SELECT series_id, season, track,
           row_number() OVER (PARTITION BY series_id, season ORDER BY min(line_no)) - 1 AS season_ord,
           count(*) OVER (PARTITION BY series_id, season) AS race_count
    FROM named_results
    WHERE session_type = 'race' AND track IS NOT NULL
    GROUP BY series_id, season, track
)
SELECT race_id, series_id, season, season_ord, race_name, track
FROM numbered_races
LEFT JOIN tracks USING (series_id, season, season_ord, race_count)
