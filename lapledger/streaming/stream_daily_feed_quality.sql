WITH lines AS (
    SELECT *, count(*) AS copies FROM named_results GROUP BY ALL
)
SELECT published_at::DATE AS published_day, sum(copies)::BIGINT AS loaded_rows, count(*) AS line_count,
       loaded_rows - line_count AS repeated_rows, count(*) - count(driver_name) AS null_driver,
       count(*) - count(team) AS null_team, count(*) - count(track) AS null_track
FROM lines
GROUP BY published_day
