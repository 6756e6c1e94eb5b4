-- The present cells of current sheets that a coercion rejects or a rule cannot read.
SELECT feed, file_id, sheet_row, col_name, raw,
    if(coercion = 'none', 'unparsed', 'wiped') AS problem
FROM cleaned_cells
WHERE is_current AND NOT is_missing AND CASE
    WHEN coercion <> 'none' THEN coerced IS NULL
    WHEN format_rule = 'date' THEN serial IS NULL
    WHEN format_rule IN ('number', 'currency', 'percent') THEN number IS NULL
    WHEN format_rule = 'checkbox' THEN cleaned NOT IN ('Y', 'N')
    WHEN format_rule = 'phone' THEN length(digits) <> 10
END
