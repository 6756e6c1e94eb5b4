-- The shortest chain of direct equals between two parts. None is longer than all links together.
WITH RECURSIVE links AS (
    SELECT DISTINCT
        max(part_key) FILTER (col_name = 'manufacturer_part_no') AS requested,
        max(part_key) FILTER (col_name = 'quoted_mfr_part_number') AS quoted
    FROM hosted_values GROUP BY record_id
    HAVING bool_or(col_name = 'direct_equal' AND value = 'Y') AND requested <> quoted
),
chains AS (
    SELECT requested, quoted, 1 AS n_links FROM links
    UNION
    SELECT c.requested, l.quoted, n_links + 1 FROM chains c JOIN links l ON l.requested = c.quoted
    WHERE l.quoted <> c.requested AND n_links < (SELECT count(*) FROM links)
)
SELECT requested AS part_key, quoted AS substitute_key, min(n_links) AS hops
FROM chains GROUP BY ALL
