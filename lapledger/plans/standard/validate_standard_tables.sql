-- uses: session_rows
WITH per_race AS (
    SELECT dataset, series_id, season, count(DISTINCT driver_id) AS n, count(driver_id) - n AS repeats
    FROM session_rows
    WHERE race_id IS NOT NULL
    GROUP BY dataset, series_id, season, race_id
), fields AS (
    SELECT dataset, series_id, season, sum(repeats) AS repeats, min(n) AS min_drivers, max(n) AS max_drivers
    FROM per_race
    GROUP BY ALL
), counts AS (
    SELECT dataset, series_id, season, count(*) AS row_count,
           count(*) - count(race_id) AS null_race_id, count(*) - count(driver_id) AS null_driver_id,
           count(*) - count(team) AS null_team, count(*) - count(track) AS null_track,
           count(*) FILTER (participated_q3 = 1 AND participated_q2 = 0) AS q3_without_q2
    FROM session_rows
    GROUP BY ALL
)
SELECT dataset, series_id, season, row_count, null_race_id, null_driver_id, null_team, null_track,
       coalesce(repeats, 0)::BIGINT AS duplicate_rows, min_drivers, max_drivers, q3_without_q2,
       null_race_id + null_driver_id + null_team + null_track + duplicate_rows + q3_without_q2 = 0
           AND min_drivers >= 19 AND max_drivers <= 20 AS passed
FROM counts
LEFT JOIN fields USING (dataset, series_id, season)
