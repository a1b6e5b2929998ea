-- uses: result_lines, resolved_names, roster_teams
SELECT series_id, season, session_type, line_no, driver_id, team AS entered_team, roster_team AS team
FROM result_lines
LEFT JOIN resolved_names USING (driver_name)
LEFT JOIN roster_teams USING (series_id, season, driver_id)
