-- Rows read, removed and remaining per accepted version.
SELECT feed, file_id, count(sheet_row) AS n_read,
    count(*) FILTER (sheet_row <> kept_row) AS n_removed,
    count(DISTINCT mdm_sort) AS n_unique,
    count(*) FILTER (mdm_sort = '') AS n_blank_key
FROM accepted_versions LEFT JOIN cleaned_records USING (feed, file_id)
GROUP BY feed, file_id
