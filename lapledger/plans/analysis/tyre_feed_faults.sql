-- uses: checked_tyre_records
SELECT race_id, driver_id, series_id, season, laps, coalesce(stints, 0) AS stint_count, fault
FROM checked_tyre_records
WHERE fault IS NOT NULL
