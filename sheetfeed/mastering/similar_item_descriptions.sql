-- All pairs of distinct token sets, compared directly.
WITH sets AS (
    SELECT min(record_id) AS id, list_sort(list_distinct(list_transform(
        regexp_extract_all(long_description, '[A-Za-z0-9]+'), lambda word: upper(word)
    ))) AS tokens
    FROM hosted_records GROUP BY tokens
),
members AS (SELECT id, len(tokens) AS size, unnest(tokens) AS token FROM sets)
SELECT a.id AS record_id_a, b.id AS record_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.token = b.token AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8
