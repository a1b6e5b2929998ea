-- uses: build_race_qualifying, disqualify_and_rerank, position_numbers
WITH rebuilt AS (
    SELECT race_id, driver_id, arg_max(coalesce(position_no, 21), row_ord) AS named_position
    FROM build_race_qualifying
    LEFT JOIN position_numbers USING (position_text)
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY race_id, driver_id
), keyed AS (
    SELECT race_id, driver_id, arg_max(coalesce(try_cast(position_text AS INTEGER), 21), qualify_id) AS keyed_position
    FROM disqualify_and_rerank
    GROUP BY race_id, driver_id
)
SELECT race_id, driver_id,
       CASE WHEN keyed_position IS NULL THEN 'named_only' WHEN named_position IS NULL THEN 'keyed_only'
            ELSE 'position' END AS issue,
       named_position, keyed_position
FROM rebuilt
FULL JOIN keyed USING (race_id, driver_id)
WHERE named_position IS DISTINCT FROM keyed_position
  AND race_id IN (SELECT race_id FROM rebuilt INTERSECT SELECT race_id FROM keyed)
