-- Each line of the qualifying sheets once, numbered within its sheet.
SELECT *, row_number() OVER (PARTITION BY series_id, season, session_type ORDER BY line_no) - 1 AS row_ord
FROM (SELECT DISTINCT * FROM named_qualifying)
