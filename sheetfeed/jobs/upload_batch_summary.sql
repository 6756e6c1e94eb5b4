-- Records and batches of 1,000 per accepted sheet of the header-driven feed.
SELECT file_id,
    coalesce(sum(n_records), 0)::BIGINT AS n_records,
    count(batch_no)::INT AS n_batches,
    coalesce(arg_max(n_records, batch_no), 0) AS last_batch_records,
    max(first_row) AS last_batch_first_row
FROM west_versions LEFT JOIN west_batches USING (file_id)
GROUP BY file_id
