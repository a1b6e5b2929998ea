-- uses: build_race_results, build_race_qualifying, backfill_race_qualifying, build_race_weather, position_numbers
WITH qualifying AS (
    SELECT race_id, driver_id, position_no AS quali_position,
           participated_q2, participated_q3, q1_time_sec, q2_time_sec, q3_time_sec
    FROM (SELECT * FROM build_race_qualifying UNION ALL BY NAME SELECT * FROM backfill_race_qualifying)
    LEFT JOIN position_numbers USING (position_text)
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY row_ord DESC, qualify_id DESC) = 1
)
SELECT r.*, rain, sunny, quali_position, participated_q2, participated_q3, q1_time_sec, q2_time_sec, q3_time_sec
FROM build_race_results r
LEFT JOIN build_race_weather USING (race_id)
LEFT JOIN qualifying USING (race_id, driver_id)
WHERE r.season BETWEEN 2019 AND 2024 AND race_id IS NOT NULL
