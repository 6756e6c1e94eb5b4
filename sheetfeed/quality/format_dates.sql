-- The distinct date cells, formatted.
SELECT * EXCLUDE (format_rule) FROM formatted_cells WHERE format_rule = 'date'
