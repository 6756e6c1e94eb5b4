-- The readable versions with exactly the rows of the readable log entry before them.
WITH contents AS (
    SELECT file_id, count(*) AS n_rows,
        to_json(list((sheet_row, cells) ORDER BY sheet_row)) AS content
    FROM versions JOIN sheet_rows USING (file_id) WHERE is_readable GROUP BY file_id
)
SELECT file_id, lag(file_id) OVER path AS previous_file_id, n_rows
FROM sheet_files LEFT JOIN contents USING (file_id)
WINDOW path AS (PARTITION BY folder, file_name ORDER BY modified_at, file_id)
QUALIFY content = lag(content) OVER path
