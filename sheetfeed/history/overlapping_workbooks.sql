-- All pairs of current, readable sheets, compared row by row.
WITH cells AS (
    SELECT file_id, sheet_row, generate_subscripts(cells, 1) AS pos, unnest(cells) AS cell
    FROM versions JOIN sheet_rows USING (file_id)
    WHERE is_current AND is_readable AND sheet_row >= 3
),
contents AS (
    SELECT DISTINCT file_id, list((pos, cell) ORDER BY pos) AS content
    FROM cells WHERE cell NOT IN (SELECT token FROM missing_tokens) GROUP BY file_id, sheet_row
),
sized AS (SELECT *, count(*) OVER (PARTITION BY file_id) AS n_rows FROM contents)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, a.n_rows AS n_rows_a, b.n_rows AS n_rows_b,
    count(*) AS n_shared
FROM sized a JOIN sized b ON a.content = b.content AND a.file_id < b.file_id
GROUP BY ALL HAVING 2 * n_shared >= least(n_rows_a, n_rows_b)
