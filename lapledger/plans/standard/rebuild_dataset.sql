-- uses: session_rows, build_season_rosters, build_race_weather, build_training_table, build_model_table
SELECT table_name, season, count(*) AS row_count,
       count(DISTINCT series_id) AS series_count, count(DISTINCT race_id) AS race_count
FROM (
    SELECT dataset AS table_name, series_id, season, race_id FROM session_rows
    UNION ALL SELECT 'rosters', series_id, season, NULL FROM build_season_rosters
    UNION ALL SELECT 'race_weather', series_id, season, race_id FROM build_race_weather
    UNION ALL SELECT 'training', series_id, season, race_id FROM build_training_table
    UNION ALL SELECT 'model', series_id, season, race_id FROM build_model_table
)
GROUP BY table_name, season
