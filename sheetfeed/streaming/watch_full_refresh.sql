-- The kept records of the current versions.
SELECT feed, file_id, sheet_row, mdm_sort, item_values FROM kept_records WHERE is_current
