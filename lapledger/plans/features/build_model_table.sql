-- uses: build_training_table, position_numbers
WITH appearances AS (
    SELECT race_id, track, min(row_ord) AS first_ord FROM build_training_table WHERE track IS NOT NULL GROUP BY ALL
), fallback AS (
    SELECT race_id, arg_max(track, first_ord) AS race_track FROM appearances GROUP BY race_id
)
SELECT series_id, season, row_ord, race_id, driver_id, coalesce(position_no, 21) AS finish_position, team,
       coalesce(track, race_track) AS track, grid, rain, sunny, quali_position,
       participated_q2, participated_q3, q1_time_sec, q2_time_sec, q3_time_sec
FROM build_training_table
LEFT JOIN fallback USING (race_id)
LEFT JOIN position_numbers USING (position_text)
