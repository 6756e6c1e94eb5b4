-- The record of each positive key from the last version that holds it.
SELECT feed, file_id, sheet_row, modified_at, mdm_sort, item_values
FROM kept_records WHERE TRY_CAST(mdm_sort AS DOUBLE) > 0
QUALIFY row_number() OVER (PARTITION BY feed, mdm_sort ORDER BY modified_at DESC, file_id DESC) = 1
