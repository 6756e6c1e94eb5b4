-- Each row that is not kept, beside the kept row of its key.
SELECT feed, file_id, d.sheet_row, mdm_sort, kept_row,
    len(list_filter(d.item_values, lambda value, n: value <> k.item_values[n]))::INT AS n_differing
FROM cleaned_records d JOIN kept_records k USING (feed, file_id, mdm_sort)
WHERE d.sheet_row <> kept_row
