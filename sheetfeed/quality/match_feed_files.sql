-- Each feed's workbooks, with their sizes and output names.
WITH sizes AS MATERIALIZED (SELECT file_id, octet_length(content) AS n_bytes FROM workbook_files)
SELECT feed, file_id, file_name, n_bytes, replace(file_name, '.xlsb', '.csv') AS output_name,
    count(*) OVER (PARTITION BY feed) AS n_feed_files
FROM taken_workbooks JOIN sizes USING (file_id)
