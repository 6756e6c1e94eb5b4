-- One XML document per current data row, from its raw cells.
WITH elements AS (
    SELECT feed, file_id, sheet_row, col_pos,
        '        <field name="' || col_label || '">' || replace(replace(replace(
            translate(if(is_missing, '', raw), '<>', ''),
            '&', '&amp;'), '"', '&quot;'), '''', '&#x27;'
        ) || '</field>' AS element
    FROM raw_cells JOIN read_texts USING (raw) WHERE is_current
)
SELECT feed, file_id, sheet_row,
    concat_ws(
        chr(10), '<?xml version="1.0" ?>', '    <request>',
        string_agg(element, chr(10) ORDER BY col_pos), '    </request>'
    ) AS record_xml
FROM elements GROUP BY feed, file_id, sheet_row
