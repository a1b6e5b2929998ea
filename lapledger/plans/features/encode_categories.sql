-- uses: build_model_table
WITH placed AS (
    SELECT team, track, row_number() OVER (ORDER BY season, series_id, row_ord) AS place FROM build_model_table
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY min(place)) - 1)::INTEGER AS category_code,
       category, count(*) AS row_count
FROM (
    SELECT 'team' AS column_name, team AS category, place FROM placed
    UNION ALL SELECT 'track', track, place FROM placed
)
GROUP BY column_name, category
