-- Fill, distinct values, longest and commonest value of each loaded column.
WITH counted AS (
    SELECT feed, col_name, nullif(cleaned, '') AS value, count(*) AS n
    FROM kept_cells WHERE is_current GROUP BY ALL
)
SELECT feed, col_name,
    coalesce(sum(n), 0)::BIGINT AS n_records,
    coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_filled,
    count(value) AS n_distinct,
    coalesce(max(length(value)), 0)::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM feed_columns LEFT JOIN counted USING (feed, col_name)
WHERE field_no > 0
GROUP BY feed, col_name
