-- The outcome of each purge request.
SELECT receipt_id, feed, cycle_id, ok, n_deleted FROM logged_requests WHERE request_kind = 'purge'
