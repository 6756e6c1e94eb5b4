-- One CSV-in-XML request per 1,000 kept records of each current sheet.
WITH lists AS (
    SELECT feed, file_id, sheet_row, item_values FROM kept_records WHERE is_current
    UNION ALL
    SELECT feed, NULL, NULL, list(col_label ORDER BY col_pos)
    FROM feed_columns WHERE field_no > 0 GROUP BY feed
),
lines AS (
    SELECT feed, file_id, sheet_row,
        ((row_number() OVER (PARTITION BY feed, file_id ORDER BY sheet_row) + 999) // 1000)::INT
            AS batch_no,
        replace(array_to_string(list_transform(item_values, lambda v: if(
            regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', v
        )), ','), '\', '\\') || chr(10) AS line
    FROM lists
),
batches AS (
    SELECT feed, file_id, batch_no, count(*) AS n_records,
        string_agg(line, '' ORDER BY sheet_row) AS csv
    FROM lines WHERE file_id IS NOT NULL GROUP BY ALL
),
fields AS (
    SELECT feed, string_agg(field_no, '.' ORDER BY col_pos) AS clist
    FROM feed_columns WHERE field_no > 0 GROUP BY feed
)
SELECT feed, b.file_id, b.batch_no, n_records,
    '<?xml version="1.0" encoding="UTF-8" ?><request><records_csv><![CDATA['
    || replace(header.line || csv, ']]>', ']]]]><![CDATA[>')
    || ']]></records_csv><clist>' || clist || '</clist><skipfirst>1</skipfirst></request>' AS body
FROM batches b JOIN fields USING (feed) JOIN lines header USING (feed)
WHERE header.file_id IS NULL
