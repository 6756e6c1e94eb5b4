-- A verdict on the last import of each current version that a positional feed takes.
WITH last_imports AS (
    SELECT *, count(*) OVER (PARTITION BY feed, file_id) AS n_attempts
    FROM logged_requests WHERE request_kind = 'import'
    QUALIFY row_number() OVER (
        PARTITION BY feed, file_id ORDER BY sent_at DESC, receipt_id DESC
    ) = 1
)
SELECT feed, file_id, coalesce(n_attempts, 0) AS n_attempts, n_records AS n_sent, n_added,
    CASE
        WHEN receipt_id IS NULL THEN 'never_sent'
        WHEN NOT ok THEN 'failed'
        WHEN n_records IS NULL OR n_added IS NULL THEN 'unknown'
        WHEN n_records <> n_added THEN 'mismatch'
        ELSE 'match'
    END AS verdict
FROM taken_versions LEFT JOIN last_imports USING (feed, file_id)
WHERE is_current AND is_positional
