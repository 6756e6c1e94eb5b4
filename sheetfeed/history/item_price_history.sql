-- The runs of consecutive timeline entries in which a key keeps its price and cost.
WITH timeline AS (
    SELECT feed, folder, file_name, file_id, modified_at,
        row_number() OVER path AS place, lead(modified_at) OVER path AS until
    FROM taken_versions WHERE is_removal OR (is_readable AND width >= min_width)
    WINDOW path AS (PARTITION BY feed, folder, file_name ORDER BY modified_at, file_id)
),
prices AS (
    SELECT feed, file_id, sheet_row,
        max(cleaned) FILTER (col_name = 'mdm_sort') AS mdm_sort,
        max(cleaned) FILTER (col_name = 'sugg_sell_price') AS sugg_sell_price,
        max(cleaned) FILTER (col_name = 'low_cost') AS low_cost
    FROM kept_cells GROUP BY ALL
),
runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY feed, folder, file_name, mdm_sort, sugg_sell_price, low_cost ORDER BY place
    ) AS run
    FROM prices JOIN timeline USING (feed, file_id) WHERE mdm_sort <> ''
)
SELECT feed, arg_min(file_id, place) AS first_file_id, mdm_sort, sugg_sell_price, low_cost,
    count(*) AS n_versions, min(modified_at) AS valid_from, last(until ORDER BY place) AS valid_to
FROM runs GROUP BY feed, folder, file_name, mdm_sort, sugg_sell_price, low_cost, run
