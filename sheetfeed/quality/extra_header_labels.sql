-- The labels of accepted sheets that no loaded column has.
WITH labels AS (
    SELECT feed, file_id, generate_subscripts(cells, 1) - 1 AS pos, unnest(cells) AS header_text
    FROM accepted_versions JOIN sheet_rows USING (file_id) WHERE sheet_row = 2
)
SELECT feed, file_id, header_text, min(pos)::INT AS first_pos
FROM labels l
WHERE header_text NOT IN (SELECT token FROM missing_tokens)
    AND NOT EXISTS (
        FROM feed_columns c WHERE c.feed = l.feed AND col_label = header_text AND field_no > 0
    )
GROUP BY ALL
