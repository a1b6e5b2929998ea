WITH flagged AS (
    SELECT *, quali_pos IS NOT NULL AND EXISTS (
        SELECT 1 FROM corrections c WHERE c.fix_kind = 'disqualify' AND c.qualify_id = k.qualify_id
    ) AS is_out
    FROM keyed_qualifying k
)
SELECT qualify_id, race_id, driver_id,
       CASE WHEN is_out THEN 'DQ' ELSE (quali_pos - (
           SELECT count(*) FROM flagged o WHERE o.is_out AND o.race_id = f.race_id AND o.quali_pos < f.quali_pos
       ))::VARCHAR END AS position_text,
       if(is_out, NULL, q1) AS q1, if(is_out, NULL, q2) AS q2, if(is_out, NULL, q3) AS q3
FROM flagged f
