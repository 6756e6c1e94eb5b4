-- The distinct cells of the timestamp columns, parsed.
SELECT feed, col_name, raw, n_cells, moment AS parsed, coerced
FROM counted_cells JOIN coerced_texts USING (raw, coercion) JOIN read_texts USING (raw)
WHERE coercion = 'timestamp'
