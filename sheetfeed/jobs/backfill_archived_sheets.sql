-- The cleaned first record per key of every accepted version.
SELECT feed, file_id, sheet_row, modified_at, is_current, mdm_sort, item_values FROM kept_records
