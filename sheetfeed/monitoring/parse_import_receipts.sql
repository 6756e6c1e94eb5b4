-- The outcome of each import request.
SELECT receipt_id, ok, n_added,
    CASE WHEN status_code IN (200, 201) AND NOT ok
        THEN regexp_extract_all(response, '<errtext>(.*?)</errtext>', 1)[1] END AS error_text
FROM logged_requests WHERE request_kind = 'import'
