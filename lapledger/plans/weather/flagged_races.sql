-- The flags of the races that have a venue, a usable payload and a readable start hour.
-- uses: usable_payloads, hourly_samples
WITH chosen AS (
    SELECT race_id, payload_id, CASE
        WHEN start_time IS NULL OR start_time = '\N' THEN 13
        ELSE try_cast(regexp_extract(start_time, '^\s*([+-]?[0-9]+)\s*(:|$)', 1) AS INTEGER)
    END AS start_hour
    FROM races
    JOIN venues USING (race_name)
    JOIN usable_payloads USING (lat, lng)
    WHERE season >= 2019 AND obs_date = race_date
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT race_id, c.payload_id,
       (count(*) FILTER (precipitation > 0.1) > 0)::INTEGER AS rain,
       (count(*) FILTER (cloudcover < 65) > 0 OR rain = 0)::INTEGER AS sunny,
       (count(sample_no) FILTER (precipitation IS NULL OR cloudcover IS NULL))::INTEGER AS null_samples
FROM chosen c
LEFT JOIN hourly_samples s ON s.payload_id = c.payload_id
    AND try_cast(time_text[12:13] AS INTEGER) BETWEEN start_hour AND least(start_hour + 2, 23)
WHERE start_hour IS NOT NULL
GROUP BY race_id, c.payload_id
