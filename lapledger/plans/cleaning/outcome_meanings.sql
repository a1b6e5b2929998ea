-- What each outcome text in the sources means. The empty text also stands for null.
-- uses: delivered_records
WITH texts AS (
    SELECT outcome AS outcome_text FROM named_results
    UNION SELECT time_text FROM keyed_results
    UNION SELECT outcome FROM delivered_records
    UNION SELECT ''
), cleaned AS (
    SELECT outcome_text, regexp_replace(lower(outcome_text), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS t FROM texts
)
SELECT outcome_text,
       (t LIKE '%:%' OR t LIKE '%lap%' OR t LIKE '+%')::INTEGER AS finished,
       1 - finished AS dnf,
       CASE WHEN t LIKE '%:%' THEN 0
            WHEN t LIKE '%lap%' THEN try_cast(regexp_extract(t, '[0-9]+') AS INTEGER)
            WHEN t LIKE '+%' THEN 0 END AS laps_down,
       CASE WHEN t LIKE '%:%' THEN 0
            WHEN regexp_full_match(t, '\+[0-9]+(\.[0-9]+)?s?') THEN trim(t, '+s')::DOUBLE END AS time_gap_sec,
       CASE WHEN regexp_full_match(t, '\+[0-9]+:[0-9]+(\.[0-9]+)?s?')
            THEN 60 * split_part(t, ':', 1)::DOUBLE + rtrim(split_part(t, ':', 2), 's')::DOUBLE
            ELSE time_gap_sec END AS corrected_gap_sec
FROM cleaned
