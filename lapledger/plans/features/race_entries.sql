-- The entries of the main races, each with the position of its last qualifying row.
-- uses: weekend_entries
SELECT *
FROM weekend_entries
LEFT JOIN (
    SELECT race_id, driver_id, quali_pos
    FROM keyed_qualifying
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id DESC) = 1
) USING (race_id, driver_id)
WHERE session_type = 'race'
