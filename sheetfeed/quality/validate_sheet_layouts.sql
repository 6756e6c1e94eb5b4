-- Each taken save's width against its feed's, with its data rows and empty rows.
WITH tokens AS (SELECT list(token) AS missing FROM missing_tokens),
counts AS (
    SELECT feed, file_id, count(*) AS n_data_rows,
        count(*) FILTER (list_has_all(missing, cells[1:n_columns])) AS n_empty_rows
    FROM taken_versions JOIN sheet_rows USING (file_id), tokens
    WHERE sheet_row >= first_data_row GROUP BY ALL
)
SELECT feed, file_id,
    CASE
        WHEN read_error IS NOT NULL THEN 'read_error'
        WHEN file_id NOT IN (SELECT file_id FROM sheet_rows) THEN 'no_rows'
        WHEN width < min_width THEN 'too_narrow'
        WHEN width > n_columns THEN 'extra_columns'
        ELSE 'ok'
    END AS status,
    width::INT AS width,
    coalesce(n_data_rows, 0) AS n_data_rows,
    coalesce(n_empty_rows, 0) AS n_empty_rows
FROM taken_versions LEFT JOIN counts USING (feed, file_id)
WHERE NOT is_removal
