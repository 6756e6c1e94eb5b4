-- Each hosted record as a line in the import dialect.
SELECT record_id, feed,
    replace(string_agg(if(
        regexp_matches(value, '[,"\r\n]'),
        '"' || replace(value, '"', '""') || '"',
        coalesce(value, '')
    ), ',' ORDER BY col_pos), '\', '\\') AS line
FROM hosted_cells JOIN feed_columns USING (feed, col_name)
WHERE field_no > 0
GROUP BY record_id, feed
