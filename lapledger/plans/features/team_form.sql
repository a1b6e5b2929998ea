-- uses: race_entries
SELECT race_id, driver_id, constructor_id, (count(DISTINCT race_id) OVER recent)::INTEGER AS prior_races,
       coalesce(avg(finish) OVER recent, 10) AS team_avg_finish_last5
FROM race_entries
WINDOW recent AS (
    PARTITION BY series_id, constructor_id ORDER BY season, round_no, race_id
    GROUPS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
