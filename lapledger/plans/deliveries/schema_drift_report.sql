-- uses: delivered_lines
WITH headers AS (
    SELECT file_id, fields, list_transform(fields, lambda f: trim(f, ' ' || chr(9))) AS names,
           first(fields) OVER (PARTITION BY file_kind, session_type ORDER BY file_id) AS first_fields
    FROM delivered_lines
    JOIN season_files USING (file_id)
    WHERE row_ord = -1
)
SELECT file_id, coalesce(len(fields), 0)::INTEGER AS column_count,
       coalesce(fields = first_fields, false) AS matches_first,
       coalesce(list_contains(list_transform(names, lambda n: lower(n)), 'track'), false) AS has_track,
       coalesce(array_to_string(
           list_filter(names, lambda n: contains(n, 'Unnamed') OR suffix(n, '_x') OR suffix(n, '_y')), '|'
       ), '') AS stray_columns
FROM season_files
LEFT JOIN headers USING (file_id)
