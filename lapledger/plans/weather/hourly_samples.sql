-- One row per element of each usable payload's time array.
-- uses: usable_payloads
SELECT payload_id, (place - 1)::INTEGER AS sample_no, lat, lng, times[place] AS time_text,
       precipitations[place] AS precipitation, cloudcovers[place] AS cloudcover
FROM (SELECT *, generate_subscripts(times, 1) AS place FROM usable_payloads)
