-- uses: weekend_entries, lap_time_meanings
WITH qualified AS (
    SELECT race_id, driver_id, constructor_id, quali_pos,
           (coalesce(q2, '') NOT IN ('', '\N'))::INTEGER AS participated_q2,
           (coalesce(q3, '') NOT IN ('', '\N'))::INTEGER AS participated_q3,
           a.lap_sec AS q1_time_sec, b.lap_sec AS q2_time_sec, c.lap_sec AS q3_time_sec
    FROM keyed_qualifying
    LEFT JOIN lap_time_meanings a ON a.lap_text = q1
    LEFT JOIN lap_time_meanings b ON b.lap_text = q2
    LEFT JOIN lap_time_meanings c ON c.lap_text = q3
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id DESC) = 1
), calendar AS (
    SELECT *, row_number() OVER (ORDER BY season, round_no, race_id) AS moment FROM races
), history AS (
    SELECT w.*, moment FROM weekend_entries w JOIN calendar USING (race_id)
), finishes AS (
    SELECT * FROM history WHERE session_type = 'race'
), cars AS (
    SELECT race_id, driver_id, r.series_id, r.season, r.circuit_id,
           coalesce(e.constructor_id, q.constructor_id) AS constructor_id, grid, quali_pos AS quali_position,
           participated_q2, participated_q3, q1_time_sec, q2_time_sec, q3_time_sec, r.moment, position_order
    FROM finishes e FULL JOIN qualified q USING (race_id, driver_id) JOIN calendar r USING (race_id)
)
SELECT c.* EXCLUDE (moment, position_order),
       coalesce((SELECT list_avg(list(finish ORDER BY moment DESC)[:5]) FROM finishes h
                 WHERE h.series_id = c.series_id AND h.driver_id = c.driver_id AND h.moment < c.moment
                ), 10) AS driver_avg_finish_last5,
       coalesce((SELECT list_avg(flatten(list(finishes ORDER BY moment DESC)[:5]))
                 FROM (SELECT series_id, constructor_id, moment, list(finish) AS finishes FROM finishes GROUP BY ALL) h
                 WHERE h.series_id = c.series_id AND h.constructor_id = c.constructor_id AND h.moment < c.moment
                ), 10) AS team_avg_finish_last5,
       (SELECT avg(finish) FROM finishes h
        WHERE h.series_id = c.series_id AND h.driver_id = c.driver_id AND h.circuit_id = c.circuit_id
          AND h.moment < c.moment) AS circuit_avg_finish,
       (SELECT avg(finish) FROM finishes h
        WHERE h.series_id = c.series_id AND h.driver_id = c.driver_id AND h.moment < c.moment) AS career_avg_finish,
       coalesce((SELECT sum(points) FROM history h
                 WHERE h.series_id = c.series_id AND h.season = c.season AND h.driver_id = c.driver_id
                   AND h.moment < c.moment), 0) AS points_before,
       position_order
FROM cars c
