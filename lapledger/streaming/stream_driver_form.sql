-- uses: race_entries
WITH recent AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, driver_id ORDER BY season DESC, round_no DESC, race_id DESC
    ) AS recency
    FROM race_entries
)
SELECT series_id, driver_id, arg_min(race_id, recency) AS last_race_id, count(*)::INTEGER AS races_used,
       avg(finish) AS current_form
FROM recent
WHERE recency <= 5
GROUP BY series_id, driver_id
