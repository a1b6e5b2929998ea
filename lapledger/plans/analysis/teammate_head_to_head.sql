-- uses: race_entries
SELECT a.series_id, a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS shared_races,
       count(*) FILTER (a.finish < b.finish) AS race_wins_a,
       count(*) FILTER (b.finish < a.finish) AS race_wins_b,
       count(*) FILTER (a.quali_pos < b.quali_pos) AS quali_wins_a,
       count(*) FILTER (b.quali_pos < a.quali_pos) AS quali_wins_b
FROM race_entries a
JOIN race_entries b ON b.race_id = a.race_id AND b.constructor_id = a.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
