-- uses: insert_missing_entries, numbered_races, resolved_names, roster_teams, outcome_meanings
WITH blocks AS (
    SELECT *, row_ord // 20 AS season_ord, count(*) OVER (PARTITION BY series_id, season) / 20 AS race_count
    FROM insert_missing_entries
)
SELECT series_id, season, row_ord, race_id, driver_id, roster_team AS team, track, position_text, grid,
       finished, dnf, laps_down, time_gap_sec
FROM blocks
LEFT JOIN numbered_races USING (series_id, season, season_ord, race_count)
LEFT JOIN resolved_names USING (driver_name)
LEFT JOIN roster_teams USING (series_id, season, driver_id)
JOIN outcome_meanings ON outcome_text = coalesce(outcome, '')
