-- The distinct cells of the numeric columns, parsed.
SELECT feed, col_name, raw, n_cells, number AS parsed, coerced
FROM counted_cells JOIN coerced_texts USING (raw, coercion) WHERE coercion = 'numeric'
