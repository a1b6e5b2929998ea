-- uses: race_entries
WITH measured AS (
    SELECT *, if(grid = 0, 20, coalesce(grid, quali_pos)) - finish_pos AS gain,
           (fastest_lap_speed - avg(fastest_lap_speed) OVER race) / nullif(stddev_pop(fastest_lap_speed) OVER race, 0)
           + (quali_pos - avg(quali_pos) OVER race) / nullif(stddev_pop(quali_pos) OVER race, 0) AS pace_gap
    FROM race_entries
    WINDOW race AS (PARTITION BY race_id)
), patterns AS (
    SELECT series_id, constructor_id,
           CASE WHEN grid = 0 THEN 'pit_lane' WHEN grid - quali_pos >= 3 THEN 'grid_penalty'
                ELSE 'as_qualified' END AS start_style,
           CASE WHEN pace_gap IS NULL THEN 'unknown' WHEN pace_gap > 0.75 THEN 'race_pace'
                WHEN pace_gap < -0.75 THEN 'one_lap_pace' ELSE 'balanced' END AS setup_bias,
           CASE WHEN finish_pos IS NULL THEN 'retire' WHEN gain IS NULL THEN 'unknown' WHEN gain >= 3 THEN 'charge'
                WHEN gain <= -3 THEN 'fade' ELSE 'hold' END AS race_shape,
           count(*) AS entry_count, count(DISTINCT race_id) AS race_count,
           min(season) AS first_season, max(season) AS last_season, avg(points) AS avg_points
    FROM measured
    GROUP BY ALL
), shares AS (
    SELECT *, entry_count / sum(entry_count) OVER (PARTITION BY series_id, constructor_id) AS team_share,
           sum(entry_count) OVER (PARTITION BY series_id, start_style, setup_bias, race_shape)
               / sum(entry_count) OVER (PARTITION BY series_id) AS series_share
    FROM patterns
)
SELECT *, team_share / series_share AS lift FROM shares WHERE race_count >= 3
