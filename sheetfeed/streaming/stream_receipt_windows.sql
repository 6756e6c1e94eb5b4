-- Requests, failures and accepted records per feed, kind and five minutes.
SELECT feed, request_kind, to_timestamp(floor(epoch(sent_at) / 300) * 300) AS window_start,
    count(*) AS n_requests, count(*) FILTER (NOT ok) AS n_failed,
    coalesce(sum(n_records) FILTER (ok), 0)::BIGINT AS n_records_ok
FROM logged_requests GROUP BY ALL
