-- The payloads that hold the three hourly arrays.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(response) THEN json_extract(response, '$.hourly') END AS hourly
    FROM weather_payloads
    WHERE http_status = 200
)
SELECT payload_id, lat, lng, obs_date, fetched_at,
       json_extract_string(hourly, '$.time[*]') AS times,
       try_cast(json_extract_string(hourly, '$.precipitation[*]') AS DOUBLE[]) AS precipitations,
       try_cast(json_extract_string(hourly, '$.cloudcover[*]') AS DOUBLE[]) AS cloudcovers
FROM parsed
WHERE json_type(hourly, '$.time') = 'ARRAY'
  AND json_type(hourly, '$.precipitation') = 'ARRAY'
  AND json_type(hourly, '$.cloudcover') = 'ARRAY'
