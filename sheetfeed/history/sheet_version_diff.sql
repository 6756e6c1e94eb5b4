-- Each accepted version's kept records against those of the path's previous accepted version.
WITH pairs AS (
    SELECT feed, file_id, lag(file_id) OVER (
        PARTITION BY feed, folder, file_name ORDER BY modified_at, file_id
    ) AS previous_file_id
    FROM accepted_versions QUALIFY previous_file_id IS NOT NULL
),
older AS (
    SELECT p.feed, p.file_id, mdm_sort, item_values AS before
    FROM pairs p JOIN kept_records k ON k.feed = p.feed AND k.file_id = p.previous_file_id
),
compared AS (
    SELECT feed, file_id, before, item_values AS after
    FROM older FULL JOIN kept_records USING (feed, file_id, mdm_sort)
)
SELECT feed, file_id, previous_file_id,
    count(after) FILTER (before IS NULL) AS n_added,
    count(before) FILTER (after IS NULL) AS n_removed,
    count(*) FILTER (before <> after) AS n_changed,
    count(*) FILTER (before = after) AS n_same
FROM pairs LEFT JOIN compared USING (feed, file_id)
GROUP BY feed, file_id, previous_file_id
