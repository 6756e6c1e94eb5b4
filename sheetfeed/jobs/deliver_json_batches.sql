-- The current batches, answered from the log up to each file's first refusal.
SELECT file_id, batch_no, n_records,
    if(batch_no > refused_batch, NULL, answer) AS status_code,
    sum(if(batch_no >= refused_batch, 0, n_records))
        OVER (PARTITION BY file_id ORDER BY batch_no)::BIGINT AS uploaded,
    sum(n_records) OVER (PARTITION BY file_id)::BIGINT AS total_records
FROM rehearsed_batches
