-- The range of the feeds' lowest costs for each stock number that several of them price.
WITH costs AS (
    SELECT s.code AS stock_no, s.feed, min(c.number) AS cost
    FROM hosted_values s JOIN hosted_values c USING (record_id)
    WHERE s.col_name = 'sim' AND s.code IS NOT NULL AND c.col_name = 'low_cost' AND c.number > 0
    GROUP BY ALL
)
SELECT stock_no, count(*) AS n_feeds, min(cost) AS min_cost, max(cost) AS max_cost,
    first(feed ORDER BY cost, feed) AS cheapest_feed, max(cost) / min(cost) AS cost_ratio
FROM costs GROUP BY stock_no HAVING n_feeds > 1
