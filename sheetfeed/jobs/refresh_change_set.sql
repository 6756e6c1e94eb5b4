-- The positive keys whose incoming and latest hosted records differ.
WITH stored AS (
    SELECT * FROM hosted_items WHERE key_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY feed, key_value ORDER BY loaded_at DESC, record_id DESC
    ) = 1
),
loaded AS (
    SELECT feed, list(col_name ORDER BY col_pos) AS names
    FROM feed_columns WHERE field_no > 0 GROUP BY feed
),
compared AS (
    SELECT feed, key_value, record_id, file_id,
        CASE WHEN record_id IS NULL THEN 'insert' WHEN file_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
        list_filter(names, lambda name, n:
            name <> 'mdm_sort' AND i.item_values[n] <> coalesce(s.item_values[n], '')
        ) AS changed
    FROM incoming_records i FULL JOIN stored s USING (feed, key_value) JOIN loaded USING (feed)
)
SELECT feed, key_value, change_kind,
    if(change_kind = 'update', array_to_string(changed, ','), NULL) AS changed_columns,
    record_id, file_id
FROM compared WHERE change_kind <> 'update' OR len(changed) > 0
