-- uses: race_entries
SELECT race_id, driver_id, season, quali_pos AS quali_position, grid, finish AS finish_position,
       grid - quali_pos AS grid_delta
FROM race_entries
