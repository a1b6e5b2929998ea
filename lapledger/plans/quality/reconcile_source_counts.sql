-- uses: result_lines
SELECT series_id, season, session_type, count(line_no) AS named_rows, count(race_id) AS keyed_rows,
       count(DISTINCT track) AS named_races, count(DISTINCT race_id) AS keyed_races,
       named_rows = keyed_rows AS rows_agree, named_races = keyed_races AS races_agree
FROM (
    SELECT series_id, season, session_type, line_no, track FROM result_lines
    UNION ALL BY NAME
    SELECT series_id, season, session_type, race_id FROM keyed_results JOIN races USING (race_id)
)
WHERE season >= 2019
GROUP BY series_id, season, session_type
