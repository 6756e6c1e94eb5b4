-- The distinct address cells, formatted.
SELECT * EXCLUDE (format_rule) FROM formatted_cells WHERE format_rule IN ('email', 'email_trim')
