-- The most frequent name and quote contact of each vendor number.
WITH vendors AS (
    SELECT record_id, feed, code AS vendor_no
    FROM hosted_values WHERE col_name = 'vendor_code' AND code IS NOT NULL
),
votes AS (
    SELECT vendor_no, col_name, if(col_name LIKE '%email', lower(stripped), stripped) AS choice,
        count(*) AS n, max(loaded_at) AS latest
    FROM vendors JOIN hosted_values USING (record_id) WHERE stripped IS NOT NULL GROUP BY ALL
),
winners AS (
    SELECT vendor_no, col_name, first(choice ORDER BY n DESC, latest DESC, choice) AS winner,
        count(*) AS n_choices
    FROM votes GROUP BY ALL
)
SELECT vendor_no, n_records, n_feeds,
    max(winner) FILTER (col_name = 'vendor_name') AS vendor_name,
    coalesce(max(n_choices) FILTER (col_name = 'vendor_name'), 0) AS n_names,
    max(winner) FILTER (col_name = 'quote_contact_phone') AS quote_contact_phone,
    max(winner) FILTER (col_name = 'quote_contact_email') AS quote_contact_email
FROM (
    SELECT vendor_no, count(*) AS n_records, count(DISTINCT feed) AS n_feeds
    FROM vendors GROUP BY ALL
) LEFT JOIN winners USING (vendor_no)
GROUP BY vendor_no, n_records, n_feeds
