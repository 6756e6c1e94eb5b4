-- Every cell of the first two rows of every sheet.
SELECT file_id, sheet_row, (generate_subscripts(cells, 1) - 1)::INT AS col_pos,
    unnest(cells) AS cell_text
FROM sheet_rows WHERE sheet_row IN (1, 2)
