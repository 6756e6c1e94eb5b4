-- Each feed's runs of consecutive failed purges.
WITH purges AS (
    SELECT feed, receipt_id, sent_at, ok,
        row_number() OVER in_order AS place,
        lead(sent_at) OVER in_order AS next_sent_at,
        row_number() OVER (PARTITION BY feed, ok ORDER BY sent_at, receipt_id) AS place_among_alike
    FROM logged_requests WHERE request_kind = 'purge'
    WINDOW in_order AS (PARTITION BY feed ORDER BY sent_at, receipt_id)
)
SELECT feed, arg_min(receipt_id, place) AS first_receipt_id, min(sent_at) AS started_at,
    max(sent_at) AS last_failed_at, count(*) AS n_failures,
    last(next_sent_at ORDER BY place) AS recovered_at
FROM purges WHERE NOT ok
GROUP BY feed, place - place_among_alike
