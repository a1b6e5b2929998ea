-- uses: delivered_records, name_keys, driver_keys
WITH sole_holders AS (
    SELECT folded_key, min(driver_id) AS driver_id
    FROM driver_keys
    WHERE folded_key <> ''
    GROUP BY folded_key
    HAVING count(*) = 1
)
SELECT file_id, file_name, count(row_ord) AS row_count, count(driver_id) AS matched_rows,
       row_count - matched_rows AS unmatched_rows, count(DISTINCT driver_id) AS distinct_drivers
FROM season_files
LEFT JOIN delivered_records USING (file_id)
LEFT JOIN name_keys ON name = driver_name
LEFT JOIN sole_holders USING (folded_key)
GROUP BY file_id, file_name
