-- The most frequent value of each master column in each cluster.
WITH votes AS (
    SELECT cluster_id, col_name, stripped, count(*) AS n, max(loaded_at) AS latest
    FROM hosted_clusters JOIN hosted_values USING (record_id)
    WHERE stripped IS NOT NULL GROUP BY ALL
),
winners AS (
    SELECT cluster_id, col_name, first(stripped ORDER BY n DESC, latest DESC, stripped) AS winner
    FROM votes GROUP BY ALL
)
SELECT cluster_id, n_records, n_feeds,
    max(winner) FILTER (col_name = 'manufacturer') AS manufacturer,
    max(winner) FILTER (col_name = 'manufacturer_part_no') AS manufacturer_part_no,
    max(winner) FILTER (col_name = 'long_description') AS long_description,
    max(winner) FILTER (col_name = 'product_category') AS product_category,
    max(winner) FILTER (col_name = 'uop') AS uop
FROM (
    SELECT cluster_id, count(*) AS n_records, count(DISTINCT feed) AS n_feeds
    FROM hosted_clusters JOIN hosted_records USING (record_id) GROUP BY ALL
) LEFT JOIN winners USING (cluster_id)
GROUP BY cluster_id, n_records, n_feeds
