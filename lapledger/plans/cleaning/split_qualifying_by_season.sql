WITH expected AS (
    SELECT series_id, season, (SELECT count(*) FROM keyed_qualifying q WHERE q.race_id = r.race_id) AS n
    FROM races r
    WHERE race_id IN (SELECT race_id FROM keyed_results WHERE session_type = 'race')
)
SELECT series_id, season, count(*) AS expected_races, count(*) FILTER (n = 0) AS missing_races,
       sum(n)::BIGINT AS qualifying_rows, missing_races = 0 AS passed, if(passed, qualifying_rows, 0) AS written_rows
FROM expected
GROUP BY series_id, season
