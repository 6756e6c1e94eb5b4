-- The kept records of current sheets with displaced columns, read through their labels.
WITH sheets AS (
    SELECT feed, file_id, first_data_row FROM taken_versions WHERE is_current AND is_readable
),
wanted AS (
    SELECT *, regexp_replace(lower(col_label), '[\t-\r\x85\pZ]', '', 'g') AS folded,
        row_number() OVER (PARTITION BY feed, folded ORDER BY col_pos) AS nth
    FROM feed_columns
),
offered AS (
    SELECT *, regexp_replace(lower(cell), '[\t-\r\x85\pZ]', '', 'g') AS folded,
        row_number() OVER (PARTITION BY file_id, folded ORDER BY pos) AS nth
    FROM (
        SELECT file_id, generate_subscripts(cells, 1) - 1 AS pos, unnest(cells) AS cell
        FROM sheet_rows WHERE sheet_row = 2
    )
),
located AS (
    SELECT *, count(*) FILTER (pos IS NULL) OVER sheet AS n_not_found
    FROM sheets JOIN wanted USING (feed) LEFT JOIN offered USING (file_id, folded, nth)
    WINDOW sheet AS (PARTITION BY feed, file_id)
    QUALIFY bool_or(pos <> col_pos) OVER sheet
        AND bool_or(col_name = 'mdm_sort' AND pos IS NOT NULL) OVER sheet
),
cells AS (
    SELECT l.*, sheet_row, coalesce(r.cells[pos + 1], '') AS raw
    FROM located l JOIN sheet_rows r USING (file_id)
    WHERE sheet_row >= first_data_row AND field_no > 0
)
SELECT feed, file_id, sheet_row, n_not_found::INT AS n_not_found,
    max(cleaned) FILTER (col_name = 'mdm_sort') AS mdm_sort,
    list(cleaned ORDER BY col_pos) AS item_values
FROM cells JOIN cleaned_texts USING (raw, coercion, format_rule)
GROUP BY feed, file_id, sheet_row, n_not_found
QUALIFY row_number() OVER (PARTITION BY feed, file_id, mdm_sort ORDER BY sheet_row) = 1
