-- uses: race_entries
WITH ranked AS (
    SELECT race_id, count(*) OVER (PARTITION BY race_id) AS n,
           row_number() OVER (PARTITION BY race_id ORDER BY quali_pos NULLS LAST, driver_id) AS predicted,
           row_number() OVER (PARTITION BY race_id ORDER BY position_order, driver_id) AS actual,
           predicted - actual AS d, greatest(11 - actual, 0) AS gain
    FROM race_entries
)
SELECT race_id, n AS entry_count, avg(abs(d)) AS mae,
       CASE WHEN n > 1 THEN 1 - 6 * sum(d * d) / (n * (n * n - 1)) END AS spearman,
       count(*) FILTER (predicted <= 3 AND actual <= 3) / least(n, 3) AS top3_accuracy,
       sum(gain / log2(predicted + 1)) FILTER (predicted <= 10) / sum(gain / log2(actual + 1)) AS ndcg_at_10
FROM ranked
GROUP BY race_id, n
