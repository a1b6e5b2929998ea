-- The records of all delivered files that are no longer than their header, with typed columns.
-- uses: delivered_lines
WITH cells AS (
    SELECT r.file_id, r.row_ord, generate_subscripts(h.fields, 1) AS place,
           lower(trim(unnest(h.fields), ' ' || chr(9))) AS name, unnest(r.fields) AS field
    FROM delivered_lines r
    JOIN delivered_lines h ON h.file_id = r.file_id AND h.row_ord = -1
    WHERE r.row_ord >= 0 AND len(r.fields) <= len(h.fields)
), typed AS (
    SELECT *, CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'None') THEN field END AS t,
           CASE WHEN regexp_full_match(t, '\s*[+-]?[0-9]+(\.0*)?\s*') THEN try_cast(t AS INTEGER) END AS n
    FROM cells
), records AS (
    SELECT file_id, row_ord,
           first(t ORDER BY place) FILTER (name = 'track') AS track,
           first(t ORDER BY place) FILTER (name = 'position') AS position_text,
           first(n ORDER BY place) FILTER (name = 'no') AS car_no,
           first(t ORDER BY place) FILTER (name = 'driver') AS driver_name,
           first(t ORDER BY place) FILTER (name = 'team') AS team,
           first(n ORDER BY place) FILTER (name = 'starting grid') AS grid,
           first(n ORDER BY place) FILTER (name = 'laps') AS laps,
           first(t ORDER BY place) FILTER (name IN ('time/retired', 'total time/gap/retirement')) AS outcome,
           first(try_cast(t AS DOUBLE) ORDER BY place) FILTER (name = 'points') AS points,
           first(t ORDER BY place) FILTER (name IN ('q1', 'sq1')) AS q1,
           first(t ORDER BY place) FILTER (name IN ('q2', 'sq2')) AS q2,
           first(t ORDER BY place) FILTER (name IN ('q3', 'sq3')) AS q3
    FROM typed
    GROUP BY file_id, row_ord
)
SELECT records.*, series_id, try_cast(regexp_extract(file_name, '[0-9]{4}') AS INTEGER) AS season,
       session_type, file_kind, modified_at
FROM records
JOIN season_files USING (file_id)
WHERE file_kind IN ('results', 'qualifying')
