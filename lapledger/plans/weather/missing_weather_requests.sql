-- uses: usable_payloads
WITH needed AS (
    SELECT lat, lng, race_date AS obs_date, count(*) AS race_count
    FROM races
    JOIN venues USING (race_name)
    WHERE season >= 2019
    GROUP BY ALL
)
SELECT lat, lng, obs_date, race_count, count(payload_id) AS failed_attempts
FROM needed
ANTI JOIN usable_payloads USING (lat, lng, obs_date)
LEFT JOIN weather_payloads USING (lat, lng, obs_date)
GROUP BY lat, lng, obs_date, race_count
