-- The accepted versions in force at each month end of 2024, with their kept rows and keys.
WITH months AS (SELECT last_day(make_date(2024, unnest(range(1, 13)), 1)) AS month_end),
in_force AS (
    SELECT month_end, arg_max(file_id, (modified_at, file_id)) AS file_id
    FROM months JOIN sheet_files ON make_timestamp(epoch_us(modified_at))::DATE <= month_end
    GROUP BY month_end, folder, file_name
),
held AS (
    SELECT feed, month_end, file_id, mdm_sort
    FROM in_force JOIN accepted_versions USING (file_id)
    LEFT JOIN kept_records USING (feed, file_id)
)
SELECT feed, month_end, count(DISTINCT file_id) AS n_files, count(mdm_sort) AS n_records,
    count(DISTINCT nullif(mdm_sort, '')) AS n_keys
FROM (SELECT DISTINCT feed, month_end FROM feed_columns, months)
LEFT JOIN held USING (feed, month_end)
GROUP BY feed, month_end
