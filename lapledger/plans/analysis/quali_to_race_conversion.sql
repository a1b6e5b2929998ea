-- uses: race_entries
SELECT season, quali_pos AS quali_position, count(*) AS entry_count,
       count(*) FILTER (finish = 1) / count(*) AS win_rate,
       count(*) FILTER (finish <= 3) / count(*) AS podium_rate,
       count(*) FILTER (points > 0) / count(*) AS points_rate,
       avg(finish) AS avg_finish
FROM race_entries
WHERE quali_pos IS NOT NULL
GROUP BY season, quali_pos
