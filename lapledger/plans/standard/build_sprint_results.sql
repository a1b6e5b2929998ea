-- uses: result_lines, numbered_sprints, resolved_names, roster_teams, outcome_meanings
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, season) AS line_count
    FROM result_lines
    WHERE session_type = 'sprint'
), sized AS (
    SELECT *, coalesce((
        SELECT arg_max(block_size, correction_id) FROM corrections c
        WHERE fix_kind = 'block_size' AND block_size > 0 AND c.race_id = s.race_id
    ), 20) AS size
    FROM numbered_sprints s
), spans AS (
    SELECT *, (sum(size) OVER (PARTITION BY series_id, season ORDER BY race_id))::BIGINT AS block_end FROM sized
), assigned AS (
    SELECT l.*, CASE WHEN EXISTS (
        SELECT 1 FROM spans e WHERE e.series_id = l.series_id AND e.season = l.season AND e.block_end = l.line_count
    ) THEN s.race_id END AS race_id
    FROM lines l
    LEFT JOIN spans s ON s.series_id = l.series_id AND s.season = l.season
        AND l.row_ord >= s.block_end - s.size AND l.row_ord < s.block_end
)
SELECT series_id, season, row_ord, race_id, driver_id, roster_team AS team, track, position_text, grid,
       finished, dnf, laps_down, time_gap_sec
FROM assigned
LEFT JOIN resolved_names USING (driver_name)
LEFT JOIN roster_teams USING (series_id, season, driver_id)
JOIN outcome_meanings ON outcome_text = coalesce(outcome, '')
