-- uses: weekend_entries
WITH weekends AS (
    SELECT race_id, driver_id, sum(points) AS weekend_points, round(coalesce(sum(sum(points)) OVER (
        PARTITION BY series_id, season, driver_id ORDER BY round_no, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0), 8) AS points_before
    FROM weekend_entries
    GROUP BY series_id, season, round_no, race_id, driver_id
)
SELECT *, (rank() OVER (PARTITION BY race_id ORDER BY points_before DESC))::INTEGER AS standing_before
FROM weekends
