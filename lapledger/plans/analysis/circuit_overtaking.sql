-- uses: race_entries
SELECT circuit_id, count(DISTINCT race_id) AS race_count, count(*) AS entry_count,
       avg(abs(grid - finish_pos)) AS avg_places_changed,
       count(*) FILTER (grid > finish_pos) / count(*) AS gainer_share,
       CASE WHEN min(grid) < max(grid) AND min(finish_pos) < max(finish_pos)
            THEN corr(grid, finish_pos) END AS grid_finish_corr
FROM race_entries
WHERE grid > 0 AND finish_pos IS NOT NULL
GROUP BY circuit_id
