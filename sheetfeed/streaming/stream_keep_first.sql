-- The first row and the number of rows of each key in each readable sheet, whatever its width.
WITH cells AS (
    SELECT feed, file_id, sheet_row, col_name, coercion, format_rule,
        coalesce(cells[col_pos + 1], '') AS raw
    FROM taken_versions JOIN sheet_rows USING (file_id) JOIN feed_columns USING (feed)
    WHERE is_readable AND sheet_row >= first_data_row
),
items AS (
    SELECT feed, file_id, sheet_row,
        max(cleaned) FILTER (col_name = 'mdm_sort') AS mdm_sort,
        max(cleaned) FILTER (col_name = 'long_description') AS description,
        max(cleaned) FILTER (col_name = 'sugg_sell_price') AS price
    FROM cells JOIN cleaned_texts USING (raw, coercion, format_rule) GROUP BY ALL
)
SELECT feed, file_id, mdm_sort, min(sheet_row) AS kept_row, count(*) AS n_rows,
    arg_min(description, sheet_row) AS long_description,
    arg_min(price, sheet_row) AS sugg_sell_price
FROM items GROUP BY feed, file_id, mdm_sort
