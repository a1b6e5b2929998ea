-- uses: result_lines
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS LAST) AS count_rank,
       column_value, count(*) AS line_count
FROM (
    SELECT unnest(['track', 'position_text', 'team', 'outcome']) AS column_name,
           unnest([track, position_text, team, outcome]) AS column_value
    FROM result_lines
)
GROUP BY column_name, column_value
