-- uses: race_entries, driver_form, team_form
SELECT race_id, driver_id, series_id, season, constructor_id, quali_pos AS quali_position, grid,
       grid - quali_pos AS grid_delta, driver_avg_finish_last5, team_avg_finish_last5, finish_position
FROM race_entries
JOIN driver_form USING (race_id, driver_id)
JOIN team_form USING (race_id, driver_id, constructor_id)
