-- The positions of readable sheets whose label is not the spec's, and how it differs.
WITH spec AS (
    SELECT *, regexp_replace(lower(col_label), '[\t-\r\x85\pZ]', '', 'g') AS folded_label
    FROM feed_columns
),
drifted AS (
    SELECT feed, file_id, col_pos, col_label, folded_label, cells[col_pos + 1] AS header_text,
        regexp_replace(lower(header_text), '[\t-\r\x85\pZ]', '', 'g') AS folded
    FROM taken_versions JOIN sheet_rows USING (file_id) JOIN spec USING (feed)
    WHERE is_readable AND sheet_row = 2 AND header_text IS DISTINCT FROM col_label
)
SELECT feed, file_id, col_pos, col_label, header_text,
    CASE
        WHEN coalesce(header_text, '') IN (SELECT token FROM missing_tokens) THEN 'missing'
        WHEN folded = folded_label THEN 'spelling'
        WHEN folded IN (SELECT s.folded_label FROM spec s WHERE s.feed = d.feed) THEN 'moved'
        ELSE 'renamed'
    END AS drift_kind
FROM drifted d
