-- uses: checked_tyre_records
SELECT *, car_count / sum(car_count) OVER (PARTITION BY series_id, season, constructor_id) AS team_share
FROM (
    SELECT series_id, season, constructor_id, array_to_string(compounds, '-') AS strategy,
           (stints - 1)::INTEGER AS stops, count(*) AS car_count,
           avg(last_laps[1] / laps) FILTER (stints > 1) AS avg_first_stop,
           avg(grid - finish_pos) FILTER (grid > 0) AS avg_places_gained
    FROM checked_tyre_records
    WHERE fault IS NULL AND finish_pos IS NOT NULL
    GROUP BY ALL
)
