-- uses: resolved_names
SELECT DISTINCT series_id, season, line_no, driver_id, driver_name, team
FROM season_drivers
LEFT JOIN resolved_names USING (driver_name)
