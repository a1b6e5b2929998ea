-- uses: build_model_table
WITH placed AS (
    SELECT *, min(row_ord) OVER (PARTITION BY race_id) AS race_start FROM build_model_table
)
SELECT series_id, season, row_ord, race_id, driver_id, team, finish_position,
       coalesce(if(driver_id IS NULL, NULL, avg(finish_position) OVER by_driver), 10) AS driver_avg_finish_last5,
       coalesce(if(team IS NULL, NULL, avg(finish_position) OVER by_team), 10) AS team_avg_finish_last5,
       grid - quali_position AS grid_delta
FROM placed
WINDOW by_driver AS (
    PARTITION BY series_id, driver_id ORDER BY season, race_start GROUPS BETWEEN 5 PRECEDING AND 1 PRECEDING
), by_team AS (
    PARTITION BY series_id, team ORDER BY season, race_start GROUPS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
