WITH covered AS (
    SELECT race_id, series_id, season,
           race_id IN (SELECT race_id FROM keyed_results WHERE session_type = 'race') AS has_results,
           race_id IN (SELECT race_id FROM keyed_qualifying) AS has_qualifying
    FROM races
)
SELECT race_id, series_id, season, row_number() OVER (PARTITION BY series_id, season ORDER BY race_id) - 1 AS key_ord,
       CASE WHEN NOT has_qualifying THEN 'results_only' WHEN NOT has_results THEN 'qualifying_only'
            ELSE 'both' END AS found_in,
       bool_and(has_results AND has_qualifying) OVER (PARTITION BY series_id, season) AS season_aligned
FROM covered
WHERE has_results OR has_qualifying
