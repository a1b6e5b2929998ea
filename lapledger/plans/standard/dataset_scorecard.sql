-- uses: session_rows, validate_standard_tables
WITH seasons AS (
    SELECT dataset, count(*) AS season_count, count(*) FILTER (passed) AS passed_seasons,
           sum(duplicate_rows) AS repeats, sum(q3_without_q2) AS broken
    FROM validate_standard_tables
    GROUP BY dataset
)
SELECT dataset, min(season) AS first_season, max(season) AS last_season, season_count, passed_seasons,
       count(DISTINCT race_id) AS race_count, count(*) AS row_count,
       (count(race_id) + count(driver_id) + count(team) + count(track)) / (4 * count(*)) AS completeness,
       1 - repeats / count(*) AS uniqueness, 1 - broken / count(*) AS validity
FROM session_rows
JOIN seasons USING (dataset)
GROUP BY dataset, season_count, passed_seasons, repeats, broken
