-- A second run takes over at each file's refused batch, which is thus sent twice.
SELECT file_id, batch_no, n_records,
    if(batch_no >= refused_batch, 2, 1) AS accepted_in_run,
    if(batch_no = refused_batch, 2, 1) AS n_sends
FROM rehearsed_batches
