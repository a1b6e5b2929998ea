WITH fields AS (
    SELECT dataset, season, count(*) AS field_size
    FROM (
        SELECT session_type AS dataset, race_id FROM keyed_results
        UNION ALL SELECT 'qualifying', race_id FROM keyed_qualifying
    )
    JOIN races USING (race_id)
    GROUP BY dataset, season, race_id
)
SELECT dataset, season, field_size, count(*) AS race_count,
       min(field_size) OVER (PARTITION BY dataset, season) AS smallest_field,
       max(field_size) OVER (PARTITION BY dataset, season) AS largest_field
FROM fields
GROUP BY dataset, season, field_size
