-- The cells of each column that count as missing, by token.
SELECT feed, col_name, token, n_cells FROM counted_cells JOIN missing_tokens ON token = raw
