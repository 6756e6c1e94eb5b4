-- The incoming record of each key, and the hosted records that none of them replaces.
SELECT feed, if(record_id IS NULL, 'inserted', 'updated') AS outcome, file_id AS origin_id,
    sheet_row, record_id, mdm_sort, item_values
FROM incoming_records LEFT JOIN (
    SELECT feed, key_value, min(record_id) AS record_id FROM hosted_items GROUP BY ALL
) USING (feed, key_value)
UNION ALL
SELECT feed, 'kept', record_id, 0, record_id, mdm_sort, item_values
FROM hosted_items ANTI JOIN incoming_records USING (feed, key_value)
