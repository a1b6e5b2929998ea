-- uses: lines_in_runs, result_lines, numbered_races, resolved_names, race_entries
WITH runs AS (
    SELECT series_id, season, session_type, line_no, run_no AS season_ord,
           max(run_no) OVER (PARTITION BY series_id, season) + 1 AS race_count
    FROM lines_in_runs
    WHERE source_table = 'named_results' AND session_type = 'race'
), short_races AS (
    SELECT series_id, season, race_id, track, list(line_no ORDER BY line_no) AS line_nos, list(driver_id) AS listed
    FROM runs
    JOIN result_lines USING (series_id, season, session_type, line_no)
    JOIN numbered_races USING (series_id, season, season_ord, race_count)
    LEFT JOIN resolved_names USING (driver_name)
    GROUP BY series_id, season, race_id, track
    HAVING count(*) = 19
)
SELECT series_id, season, coalesce(line_nos[greatest(position_order, 0)], line_nos[-1] + 1) AS line_no, track,
       coalesce(finish_pos::VARCHAR, if(position_text = 'D', 'DQ', 'NC')) AS position_text,
       forename || ' ' || surname AS driver_name, race_id, driver_id
FROM short_races
JOIN race_entries USING (series_id, season, race_id)
LEFT JOIN drivers USING (driver_id)
WHERE NOT list_contains(listed, driver_id)
QUALIFY count(*) OVER (PARTITION BY race_id) = 1
