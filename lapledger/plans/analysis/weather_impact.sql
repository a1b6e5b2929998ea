-- uses: race_entries, build_race_weather
SELECT circuit_id,
       CASE WHEN rain IS NULL THEN 'unknown' WHEN rain = 0 THEN 'dry' WHEN sunny = 1 THEN 'mixed' ELSE 'wet' END
           AS conditions,
       count(DISTINCT race_id) AS race_count, count(*) AS entry_count,
       1 - count(finish_pos) / count(*) AS unclassified_rate,
       avg(abs(grid - finish_pos)) FILTER (grid > 0) AS avg_places_changed
FROM race_entries
JOIN build_race_weather USING (race_id)
GROUP BY circuit_id, conditions
