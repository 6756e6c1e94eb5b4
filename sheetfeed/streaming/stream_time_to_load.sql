-- Each readable save's first successful import at or after it.
SELECT v.feed, v.file_id, min(sent_at) AS imported_at,
    (epoch_us(min(sent_at)) - epoch_us(modified_at)) // 1000000 AS delay_seconds
FROM taken_versions v LEFT JOIN logged_requests r
    ON r.feed = v.feed AND r.file_id = v.file_id
    AND request_kind = 'import' AND ok AND sent_at >= modified_at
WHERE is_readable AND is_positional
GROUP BY v.feed, v.file_id, modified_at
