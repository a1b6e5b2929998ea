-- uses: ingest_result_files, newest_deliveries, numbered_races, resolved_names, roster_teams, outcome_meanings
WITH delivered AS (
    SELECT *, row_ord // 20 AS season_ord, count(*) OVER (PARTITION BY file_id, row_ord // 20) AS block_rows
    FROM ingest_result_files
    SEMI JOIN newest_deliveries USING (file_id)
    WHERE session_type = 'race'
), sized AS (
    SELECT *, CASE WHEN min(block_rows) OVER file = 20 AND count(*) OVER file = max(row_ord) OVER file + 1
                   THEN count(*) OVER file // 20 END AS race_count
    FROM delivered
    WINDOW file AS (PARTITION BY file_id)
)
SELECT series_id, season, row_ord, file_id, race_id, driver_id, roster_team AS team, track, position_text, grid,
       finished, dnf, laps_down, time_gap_sec
FROM sized
LEFT JOIN numbered_races USING (series_id, season, season_ord, race_count)
LEFT JOIN resolved_names USING (driver_name)
LEFT JOIN roster_teams USING (series_id, season, driver_id)
JOIN outcome_meanings ON outcome_text = coalesce(outcome, '')
