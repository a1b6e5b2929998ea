-- uses: result_lines, position_numbers, outcome_meanings
WITH measures AS (
    SELECT season, unnest(['time_gap_sec', 'finish_position']) AS measure,
           unnest([time_gap_sec, coalesce(position_no, 21)]) AS x
    FROM result_lines
    LEFT JOIN position_numbers USING (position_text)
    JOIN outcome_meanings ON outcome_text = coalesce(outcome, '')
    WHERE session_type = 'race'
)
SELECT measure, season, count(*) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM measures
WHERE x IS NOT NULL
GROUP BY measure, season
