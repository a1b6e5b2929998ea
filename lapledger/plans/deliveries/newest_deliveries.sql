-- The newest delivery of each sheet, with its number of rows and the number of deliveries.
-- uses: delivered_records
SELECT series_id, season, file_kind, session_type, file_id, count(*) AS row_count,
       count(*) OVER sheet AS delivery_count
FROM delivered_records
WHERE season IS NOT NULL
GROUP BY series_id, season, file_kind, session_type, file_id, modified_at
WINDOW sheet AS (PARTITION BY series_id, season, file_kind, session_type)
QUALIFY row_number() OVER (sheet ORDER BY modified_at DESC, file_id DESC) = 1
