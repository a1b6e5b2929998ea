WITH compared AS (
    SELECT race_id, series_id, season, round_no,
           lag(round_no) OVER (PARTITION BY series_id, season ORDER BY race_id) AS previous_round,
           coalesce(round_no < previous_round, false) AS steps_back
    FROM races
)
SELECT * FROM compared QUALIFY bool_or(steps_back) OVER (PARTITION BY series_id, season)
