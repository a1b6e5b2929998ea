-- uses: build_race_results
SELECT series_id, season, count(*) AS row_count,
       count(*) FILTER (race_id IS NULL OR driver_id IS NULL OR team IS NULL OR track IS NULL) AS bad_rows,
       if(bad_rows > 0, 'blocked', 'published') AS status,
       CASE WHEN count(race_id) < count(*) THEN 'race_id'
            WHEN count(driver_id) < count(*) THEN 'driver_id'
            WHEN count(team) < count(*) THEN 'team'
            WHEN count(track) < count(*) THEN 'track' END AS reason,
       if(bad_rows > 0, 0, row_count) AS published_rows
FROM build_race_results
GROUP BY series_id, season
