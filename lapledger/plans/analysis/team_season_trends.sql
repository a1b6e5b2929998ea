-- uses: weekend_entries
WITH seasons AS (
    SELECT series_id, season, constructor_id, round(sum(points), 8) AS total_points,
           (rank() OVER (PARTITION BY series_id, season ORDER BY total_points DESC))::INTEGER AS standing,
           avg(finish) FILTER (session_type = 'race') AS avg_finish
    FROM weekend_entries
    GROUP BY series_id, season, constructor_id
)
SELECT s.*, s.total_points - p.total_points AS points_change, s.avg_finish - p.avg_finish AS avg_finish_change
FROM seasons s
LEFT JOIN seasons p ON p.series_id = s.series_id AND p.constructor_id = s.constructor_id AND p.season = s.season - 1
