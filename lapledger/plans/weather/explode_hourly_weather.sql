-- uses: hourly_samples
SELECT payload_id, sample_no, lat, lng, try_strptime(time_text, '%Y-%m-%dT%H:%M') AS observed_at,
       precipitation, cloudcover
FROM hourly_samples
