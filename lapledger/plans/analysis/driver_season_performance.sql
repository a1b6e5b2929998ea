-- uses: weekend_entries
SELECT series_id, season, driver_id, round(sum(points), 8) AS total_points,
       count(*) FILTER (session_type = 'race') AS entry_count,
       count(*) FILTER (session_type = 'race' AND finish_pos = 1) AS wins,
       count(*) FILTER (session_type = 'race' AND finish_pos BETWEEN 1 AND 3) AS podiums,
       avg(finish) FILTER (session_type = 'race') AS avg_finish,
       (rank() OVER (PARTITION BY series_id, season ORDER BY total_points DESC))::INTEGER AS standing
FROM weekend_entries
GROUP BY series_id, season, driver_id
