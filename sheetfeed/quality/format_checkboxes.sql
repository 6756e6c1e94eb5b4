-- The distinct yes/no cells, formatted.
SELECT * EXCLUDE (format_rule) FROM formatted_cells WHERE format_rule = 'checkbox'
