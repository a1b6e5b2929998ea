-- The qualifying sheets of races and sprints in the standard layout.
-- uses: qualifying_lines, lines_in_runs, parse_lap_times, numbered_races, numbered_sprints
-- uses: resolved_names, roster_teams
WITH runs AS (
    SELECT series_id, season, session_type, line_no, run_no AS season_ord,
           max(run_no) OVER (PARTITION BY series_id, season, session_type) + 1 AS race_count
    FROM lines_in_runs
    WHERE source_table = 'named_qualifying'
), sessions AS (
    SELECT 'race' AS session_type, series_id, season, season_ord, race_count, race_id FROM numbered_races
    UNION ALL
    SELECT 'sprint', series_id, season, season_ord, race_count, race_id FROM numbered_sprints
)
SELECT session_type, series_id, season, row_ord, race_id, driver_id, roster_team AS team, track, position_text,
       participated_q2, participated_q3, q1_time_sec, q2_time_sec, q3_time_sec
FROM qualifying_lines
JOIN runs USING (series_id, season, session_type, line_no)
JOIN parse_lap_times USING (series_id, season, session_type, line_no)
LEFT JOIN sessions USING (session_type, series_id, season, season_ord, race_count)
LEFT JOIN resolved_names USING (driver_name)
LEFT JOIN roster_teams USING (series_id, season, driver_id)
