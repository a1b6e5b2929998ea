-- uses: race_entries
SELECT race_id, driver_id, circuit_id, count(*) OVER here AS prior_visits,
       avg(finish) OVER here AS circuit_avg_finish, min(finish) OVER here AS circuit_best_finish,
       avg(finish) OVER anywhere - avg(finish) OVER here AS circuit_advantage
FROM race_entries
WINDOW here AS (
    PARTITION BY series_id, driver_id, circuit_id ORDER BY season, round_no, race_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), anywhere AS (
    PARTITION BY series_id, driver_id ORDER BY season, round_no, race_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
