-- uses: result_lines, resolved_names
SELECT series_id, season, session_type, line_no, driver_name, driver_id,
       coalesce(match_kind, 'unmatched') AS match_kind
FROM result_lines
LEFT JOIN resolved_names USING (driver_name)
