-- The hosted records without a positive key, by feed and kind of key.
WITH contents AS (
    SELECT record_id, list(coalesce(value, '') ORDER BY col_name) AS content
    FROM hosted_cells GROUP BY record_id
)
SELECT feed,
    CASE WHEN stripped IS NULL THEN 'blank' WHEN number = 0 THEN 'zero'
        WHEN number < 0 THEN 'negative' ELSE 'text' END AS key_kind,
    count(*) AS n_records, count(DISTINCT content) AS n_distinct,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM hosted_values JOIN contents USING (record_id)
WHERE col_name = 'mdm_sort' AND (number > 0) IS NOT TRUE
GROUP BY feed, key_kind
