-- The distinct price and percentage cells, formatted.
SELECT * EXCLUDE (format_rule) FROM formatted_cells WHERE format_rule IN ('currency', 'percent')
