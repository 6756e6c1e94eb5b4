-- The keys that two or more current sheets of a feed hold.
SELECT feed, mdm_sort, count(*) AS n_files, count(DISTINCT item_values) AS n_variants,
    arg_max(file_id, (modified_at, file_id)) AS newest_file_id
FROM kept_records WHERE is_current AND mdm_sort <> ''
GROUP BY feed, mdm_sort HAVING n_files > 1
