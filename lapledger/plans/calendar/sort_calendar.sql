-- uses: numbered_races
SELECT race_id, series_id, season, round_no,
       row_number() OVER (ORDER BY series_id, season, round_no, race_id) - 1 AS calendar_ord, season_ord
FROM numbered_races
WHERE season >= 2019
