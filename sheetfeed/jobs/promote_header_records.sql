-- Each data row with its sheet's labels. Labels that still clash once numbered are not covered.
WITH positions AS (
    SELECT file_id, first_data_row, unnest(range(least(width, n_columns))) AS pos FROM west_versions
),
named AS (
    SELECT p.*, coalesce(h.cells[pos + 1], '') AS cell,
        if(cell IN (SELECT token FROM missing_tokens), 'Unnamed: ' || pos, cell) AS name
    FROM positions p LEFT JOIN sheet_rows h ON h.file_id = p.file_id AND h.sheet_row = 2
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY pos) - 1 AS n_earlier
    FROM named
)
SELECT file_id, sheet_row,
    list(if(n_earlier = 0, name, name || '.' || n_earlier) ORDER BY pos) AS labels,
    list(if(token IS NULL, cells[pos + 1], NULL) ORDER BY pos) AS cell_values
FROM numbered JOIN sheet_rows USING (file_id) LEFT JOIN missing_tokens ON token = cells[pos + 1]
WHERE sheet_row >= first_data_row
GROUP BY file_id, sheet_row
