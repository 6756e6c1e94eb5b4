-- The workbooks that no feed takes, with the first reason that applies.
SELECT file_id, folder, file_name,
    CASE
        WHEN folder <> 'Shared Documents' THEN 'folder'
        WHEN EXISTS (FROM feed_specs WHERE contains(file_name, name_token)) THEN 'ending'
        WHEN EXISTS (FROM feed_specs WHERE contains(upper(file_name), name_token)) THEN 'case'
        ELSE 'no_token'
    END AS reason
FROM workbook_files ANTI JOIN taken_workbooks USING (file_id)
