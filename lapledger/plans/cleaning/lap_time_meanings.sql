-- The seconds of each qualifying text in the sources that reads as a time.
WITH texts AS (
    SELECT unnest([q1, q2, q3]) AS lap_text FROM named_qualifying
    UNION SELECT unnest([q1, q2, q3]) FROM keyed_qualifying
), split AS (
    SELECT lap_text, regexp_replace(lap_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS t,
           try_cast(string_split(t, ':') AS DOUBLE[]) AS p
    FROM texts
)
SELECT lap_text,
       CASE len(p) WHEN 2 THEN 60 * p[1] + p[2] ELSE 3600 * p[1] + 60 * p[2] + p[3] END AS lap_sec,
       p[-1] >= 60 AS suspect
FROM split
WHERE regexp_full_match(t, '([0-9]+:)?[0-9]+:[0-9]+(\.[0-9]+)?')
