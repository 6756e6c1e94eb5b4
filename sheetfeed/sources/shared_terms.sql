-- Terms that the SQL definitions of the queries share. DuckDB evaluates only those that are used.

-- The archive's log, with each entry's standing.
versions AS (
    SELECT *,
        NOT is_removal AND read_error IS NULL AS is_readable,
        NOT is_removal AND row_number() OVER (
            PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC
        ) = 1 AS is_current,
        (SELECT coalesce(max(len(cells)), 0) FROM sheet_rows r WHERE r.file_id = f.file_id) AS width
    FROM sheet_files f
),
taken_versions AS (
    SELECT *, feed IN (SELECT feed FROM feed_columns) AS is_positional
    FROM versions JOIN feed_specs ON contains(file_name, name_token)
    WHERE folder = 'Shared Documents' AND (
        len(name_endings) = 0
        OR len(list_filter(name_endings, lambda e: ends_with(lower(file_name), lower(e)))) > 0
    )
),
taken_workbooks AS (
    SELECT feed, file_id, file_name
    FROM workbook_files JOIN feed_specs ON contains(file_name, name_token)
    WHERE folder = 'Shared Documents' AND (
        len(name_endings) = 0
        OR len(list_filter(name_endings, lambda e: ends_with(lower(file_name), lower(e)))) > 0
    )
),
accepted_versions AS (
    SELECT * FROM taken_versions WHERE is_readable AND width >= min_width AND is_positional
),
accepted_rows AS (
    SELECT feed, file_id, sheet_row, cells, is_current, modified_at
    FROM accepted_versions JOIN sheet_rows USING (file_id)
    WHERE sheet_row >= first_data_row
),

-- Whole-cell texts that stand for a missing value.
missing_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
raw_cells AS (
    SELECT * EXCLUDE (cells), coalesce(cells[col_pos + 1], '') AS raw
    FROM accepted_rows JOIN feed_columns USING (feed)
),

-- Every distinct text of the archive, with each way of reading it.
read_texts AS (
    SELECT raw,
        raw IN (SELECT token FROM missing_tokens) AS is_missing,
        CASE WHEN isfinite(TRY_CAST(raw AS DOUBLE)) AND regexp_full_match(
            raw, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*'
        ) THEN TRY_CAST(raw AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(raw, '[0-9]+\.?[0-9]*|\.[0-9]+')
            AND TRY_CAST(raw AS DOUBLE) < 106752 THEN TRY_CAST(raw AS DOUBLE) END AS serial,
        CASE
            WHEN regexp_full_match(raw, '\d\d?/\d\d?/\d{4}') THEN try_strptime(raw, '%m/%d/%Y')
            WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d') THEN try_strptime(raw, '%Y-%m-%d')
            WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                THEN try_strptime(replace(raw, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS written,
        coalesce(
            TIMESTAMP '1899-12-30' + to_seconds(round(serial * 86400)::BIGINT),
            CASE WHEN year(written) BETWEEN 1678 AND 2261 THEN written END
        ) AS moment,
        regexp_replace(number::VARCHAR, '[-.]|e.*', '', 'g') AS figures,
        TRY_CAST(split_part(number::VARCHAR, 'e', 2) AS INT) AS exponent,
        CASE
            WHEN number = 0 THEN '0'
            WHEN exponent IS NULL THEN regexp_replace(number::VARCHAR, '\.0$', '')
            WHEN exponent > 0 THEN if(number < 0, '-', '') || rpad(figures, exponent + 1, '0')
            ELSE if(number < 0, '-0.', '0.') || repeat('0', -exponent - 1) || figures
        END AS plain_number
    FROM (SELECT unnest(cells) AS raw FROM sheet_rows UNION SELECT '')
),
coerced_texts AS (
    SELECT raw, is_missing, 'none' AS coercion, if(is_missing, NULL, raw) AS coerced, number, serial
    FROM read_texts
    UNION ALL
    SELECT raw, is_missing, 'numeric', plain_number, if(number = 0, 0, number),
        if(number >= 0 AND number < 106752, number, NULL)
    FROM read_texts
    UNION ALL
    SELECT raw, is_missing, 'timestamp',
        replace(strftime(moment, '%Y-%m-%d %H:%M:%S'), ' 00:00:00', ''), NULL, NULL
    FROM read_texts
    UNION ALL
    SELECT raw, is_missing, 'strict',
        CASE WHEN raw IN ('Y', 'Yes', 'TRUE', 'True') THEN 'Y'
            WHEN raw IN ('N', 'No', 'FALSE', 'False') THEN 'N' END, NULL, NULL
    FROM read_texts
),
cleaned_texts AS (
    SELECT *,
        regexp_replace(coerced, '\P{Nd}', '', 'g') AS digits,
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS outer_space,
        replace(upper(coerced), 'ẞ', 'SS') AS capitals,
        replace(replace(replace(replace(replace(
            coerced, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'
        ) AS escaped,
        coalesce(CASE
            WHEN format_rule = 'date' THEN (DATE '1899-12-30' + floor(serial)::INT)::VARCHAR
            WHEN format_rule = 'number' AND number = 0 THEN '0'
            WHEN format_rule = 'number' AND number = floor(number) THEN printf('%.0f', number)
            WHEN format_rule IN ('number', 'currency', 'percent') THEN printf('%.2f', number)
            WHEN format_rule = 'checkbox' AND capitals IN ('YES', 'TRUE', '1') THEN 'Y'
            WHEN format_rule = 'checkbox' AND capitals IN ('NO', 'FALSE', '0') THEN 'N'
            WHEN format_rule = 'checkbox' THEN capitals
            WHEN format_rule = 'phone' AND length(digits) = 10
                THEN '(' || digits[1:3] || ') ' || digits[4:6] || '-' || digits[7:10]
            WHEN format_rule = 'email' THEN lower(regexp_replace(coerced, outer_space, '', 'g'))
            WHEN format_rule = 'email_trim' THEN regexp_replace(coerced, outer_space, '', 'g')
            WHEN format_rule = 'text' THEN regexp_replace(
                regexp_replace(escaped, '[\x00-\x08\x0b\x0c\x0e-\x1f]', '', 'g'),
                outer_space, '', 'g'
            )
        END, coerced, '') AS cleaned
    FROM coerced_texts JOIN (
        SELECT coercion, format_rule FROM feed_columns
        UNION SELECT 'none', format_rule FROM feed_columns
    ) USING (coercion)
),
cleaned_cells AS (
    SELECT * FROM raw_cells JOIN cleaned_texts USING (raw, coercion, format_rule)
),
counted_cells AS (
    SELECT feed, col_name, coercion, format_rule, raw, count(*) AS n_cells
    FROM raw_cells GROUP BY ALL
),
formatted_cells AS (
    SELECT feed, col_name, raw, n_cells, cleaned AS formatted, format_rule
    FROM counted_cells JOIN cleaned_texts t USING (raw, format_rule)
    WHERE t.coercion = 'none'
),
cleaned_records AS (
    SELECT *, min(sheet_row) OVER (PARTITION BY feed, file_id, mdm_sort) AS kept_row
    FROM (
        SELECT feed, file_id, sheet_row, modified_at, is_current,
            max(cleaned) FILTER (col_name = 'mdm_sort') AS mdm_sort,
            list(cleaned ORDER BY col_pos) AS item_values
        FROM cleaned_cells WHERE field_no > 0 GROUP BY ALL
    )
),
kept_records AS (
    SELECT * EXCLUDE (kept_row) FROM cleaned_records WHERE sheet_row = kept_row
),
kept_cells AS (
    SELECT * FROM cleaned_cells SEMI JOIN kept_records USING (feed, file_id, sheet_row)
    WHERE field_no > 0
),
incoming_records AS (
    SELECT *, TRY_CAST(mdm_sort AS DOUBLE) AS key_value
    FROM kept_records WHERE is_current AND key_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY feed, key_value ORDER BY modified_at DESC, file_id DESC, sheet_row
    ) = 1
),

-- The header-driven feed's sheets and their batches.
west_versions AS (
    SELECT * FROM taken_versions WHERE feed = 'west' AND is_readable AND width >= min_width
),
west_batches AS (
    SELECT file_id, is_current, batch_no, count(*) AS n_records, min(sheet_row) AS first_row
    FROM (
        SELECT file_id, is_current, sheet_row,
            ((row_number() OVER (PARTITION BY file_id ORDER BY sheet_row) + 999) // 1000)::INT
                AS batch_no
        FROM west_versions JOIN sheet_rows USING (file_id) WHERE sheet_row >= first_data_row
    ) GROUP BY ALL
),
rehearsed_batches AS (
    SELECT *, min(batch_no) FILTER (answer <> 200) OVER (PARTITION BY file_id) AS refused_batch
    FROM (
        SELECT *, coalesce((
            SELECT arg_max(status_code, (sent_at, receipt_id)) FROM load_receipts r
            WHERE request_kind = 'batch' AND status_code IS NOT NULL
                AND r.file_id = b.file_id AND r.batch_no = b.batch_no
        ), 200) AS answer
        FROM west_batches b WHERE is_current
    )
),

-- The hosted records, with their keys and codes read.
hosted_cells AS (
    SELECT * FROM hosted_records UNPIVOT INCLUDE NULLS (
        value FOR col_name IN (COLUMNS(* EXCLUDE (record_id, feed, loaded_at)))
    )
),
hosted_values AS (
    SELECT *,
        nullif(regexp_replace(
            value, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        ), '') AS stripped,
        CASE WHEN isfinite(TRY_CAST(value AS DOUBLE)) AND regexp_full_match(
            value, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*'
        ) THEN TRY_CAST(value AS DOUBLE) END AS number,
        if(regexp_full_match(stripped, '[0-9]+'), nullif(ltrim(stripped, '0'), ''), NULL) AS code,
        upper(regexp_replace(value, '[^A-Za-z0-9]', '', 'g')) AS reduced,
        if(length(reduced) >= 6 AND regexp_matches(reduced, '[0-9]'), reduced, NULL) AS part_key
    FROM hosted_cells
),
hosted_items AS (
    SELECT record_id, feed, loaded_at,
        max(value) FILTER (col_name = 'mdm_sort') AS mdm_sort,
        max(number) FILTER (col_name = 'mdm_sort') AS key_value,
        coalesce(list(value ORDER BY col_pos) FILTER (field_no > 0), []) AS item_values
    FROM hosted_values LEFT JOIN feed_columns USING (feed, col_name) GROUP BY ALL
),
hosted_clusters AS (
    WITH RECURSIVE codes AS (
        SELECT record_id, col_name, if(col_name = 'sim', code, part_key) AS link
        FROM hosted_values WHERE col_name IN ('sim', 'manufacturer_part_no')
    ),
    linked AS (
        SELECT a.record_id, b.record_id AS other_id FROM codes a JOIN codes b USING (col_name, link)
    ),
    reached AS (
        SELECT record_id, record_id AS other_id FROM hosted_records
        UNION
        SELECT r.record_id, l.other_id FROM reached r JOIN linked l ON l.record_id = r.other_id
    )
    SELECT record_id, min(other_id) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY record_id
),

-- Each logged request once, with its outcome.
logged_requests AS (
    SELECT DISTINCT *,
        coalesce(if(
            request_kind = 'batch',
            status_code = 200,
            status_code IN (200, 201) AND contains(response, '<errcode>0</errcode>')
        ), false) AS ok,
        if(ok AND request_kind = 'import', TRY_CAST(
            regexp_extract(response, '<num_recs_added>([0-9]+)</num_recs_added>', 1) AS BIGINT
        ), NULL) AS n_added,
        if(ok AND request_kind = 'purge', TRY_CAST(
            regexp_extract(response, '<num_records_deleted>([0-9]+)</num_records_deleted>', 1)
            AS BIGINT
        ), NULL) AS n_deleted
    FROM load_receipts
)
