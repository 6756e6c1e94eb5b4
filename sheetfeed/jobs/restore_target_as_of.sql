-- The kept records of each path's last version that had been seen by the middle of 2024.
SELECT feed, file_id, sheet_row, mdm_sort, item_values
FROM kept_records
WHERE file_id IN (
    SELECT arg_max(file_id, (modified_at, file_id))
    FROM sheet_files
    WHERE seen_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY folder, file_name
)
