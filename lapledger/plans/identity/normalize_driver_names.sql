-- uses: name_keys
SELECT name AS driver_name, light_key, folded_key, ascii_key
FROM name_keys
WHERE name IN (
    SELECT driver_name FROM named_results
    UNION SELECT driver_name FROM named_qualifying
    UNION SELECT driver_name FROM season_drivers
)
