-- Each logged batch's state by its latest receipt, and the records uploaded up to it.
WITH latest AS (
    SELECT cycle_id, file_id, batch_no, ok, coalesce(n_records, 0) AS size
    FROM logged_requests
    WHERE request_kind = 'batch' AND file_id IS NOT NULL AND batch_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id, file_id, batch_no ORDER BY sent_at DESC, receipt_id DESC
    ) = 1
),
marked AS (
    SELECT *, min(batch_no) FILTER (NOT ok) OVER (PARTITION BY cycle_id, file_id) AS failed
    FROM latest
)
SELECT cycle_id, file_id, batch_no,
    CASE WHEN batch_no = failed THEN 'failed' WHEN batch_no > failed THEN 'skipped'
        ELSE 'uploaded' END AS batch_state,
    sum(if(batch_no >= failed, 0, size))
        OVER (PARTITION BY cycle_id, file_id ORDER BY batch_no)::BIGINT AS uploaded,
    sum(size) OVER (PARTITION BY cycle_id, file_id)::BIGINT AS total_records
FROM marked
