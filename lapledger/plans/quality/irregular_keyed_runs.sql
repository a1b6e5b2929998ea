WITH numbered AS (
    SELECT race_id, row_number() OVER (ORDER BY qualify_id) - 1 AS row_ord,
           row_ord - row_number() OVER (PARTITION BY race_id ORDER BY qualify_id) AS island
    FROM keyed_qualifying
)
SELECT min(row_ord) AS start_ord, max(row_ord) AS end_ord, count(*) AS run_size, race_id
FROM numbered
GROUP BY race_id, island
HAVING count(*) <> 20
