-- The coerced cells of each accepted sheet's first five data rows.
SELECT feed, file_id,
    (row_number() OVER (PARTITION BY feed, file_id ORDER BY sheet_row) - 1)::INT AS row_no,
    sheet_row, list(coerced ORDER BY col_pos) AS cell_values
FROM raw_cells JOIN coerced_texts USING (raw, coercion)
GROUP BY feed, file_id, sheet_row
QUALIFY row_no < 5
