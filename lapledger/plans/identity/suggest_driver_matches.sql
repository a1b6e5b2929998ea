-- uses: name_keys, driver_keys
WITH unknown AS (
    SELECT DISTINCT ascii_key AS name_key
    FROM name_keys
    WHERE name IN (SELECT driver_name FROM named_results UNION SELECT driver_name FROM season_drivers)
      AND ascii_key <> ''
      AND ascii_key NOT IN (SELECT ascii_key FROM driver_keys)
)
SELECT name_key,
       first(driver_id ORDER BY levenshtein(name_key, ascii_key), driver_id) AS driver_id,
       min(levenshtein(name_key, ascii_key))::INTEGER AS edit_distance,
       count(driver_id) AS candidate_count
FROM unknown
LEFT JOIN driver_keys ON levenshtein(name_key, ascii_key) <= 2
GROUP BY name_key
