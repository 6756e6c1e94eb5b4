-- The distinct cells of the strict yes/no columns, mapped.
SELECT feed, col_name, raw, n_cells, coerced
FROM counted_cells JOIN coerced_texts USING (raw, coercion) WHERE coercion = 'strict'
