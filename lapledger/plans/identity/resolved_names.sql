-- The driver id that each spelling resolves to.
-- uses: name_keys, driver_keys
WITH by_key AS (
    SELECT ascii_key, count(*) AS namesakes, CASE WHEN count(*) = 1 THEN min(driver_id) END AS named_id
    FROM driver_keys
    WHERE ascii_key <> ''
    GROUP BY ascii_key
), overrides AS (
    SELECT light_key, driver_id AS override_id
    FROM corrections
    JOIN name_keys ON name = driver_name
    WHERE fix_kind = 'driver_id'
    QUALIFY row_number() OVER (PARTITION BY light_key ORDER BY correction_id DESC) = 1
)
SELECT name AS driver_name, coalesce(named_id, override_id) AS driver_id,
       CASE WHEN named_id IS NOT NULL THEN 'name'
            WHEN override_id IS NOT NULL THEN 'correction'
            WHEN namesakes > 1 THEN 'ambiguous'
            ELSE 'unmatched' END AS match_kind
FROM name_keys
LEFT JOIN by_key USING (ascii_key)
LEFT JOIN overrides USING (light_key)
