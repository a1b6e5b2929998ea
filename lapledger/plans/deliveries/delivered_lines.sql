-- Every non-empty line of the delivered files as a list of values. The header has row_ord -1.
WITH split AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> ''
    ) AS lines
    FROM season_files
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) - 2 AS row_ord, unnest(lines) AS line FROM split
)
SELECT file_id, row_ord, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
) AS fields
FROM numbered
