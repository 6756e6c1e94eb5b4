-- How each reload cycle ended.
SELECT feed, cycle_id,
    CASE
        WHEN count(*) FILTER (request_kind = 'purge') = 0 THEN 'no_purge'
        WHEN count(*) FILTER (request_kind = 'purge' AND ok) = 0 THEN 'skipped'
        WHEN count(*) FILTER (request_kind = 'import' AND ok) = 0 THEN 'left_empty'
        WHEN count(*) FILTER (request_kind = 'import' AND NOT ok) > 0 THEN 'partial'
        ELSE 'complete'
    END AS outcome,
    count(*) FILTER (request_kind = 'import') AS n_imports,
    count(*) FILTER (request_kind = 'import' AND NOT ok) AS n_failed,
    coalesce(sum(n_deleted), 0)::BIGINT AS n_deleted,
    coalesce(sum(n_added), 0)::BIGINT AS n_added,
    min(sent_at) AS started_at, max(sent_at) AS ended_at
FROM logged_requests WHERE request_kind IN ('purge', 'import')
GROUP BY feed, cycle_id
