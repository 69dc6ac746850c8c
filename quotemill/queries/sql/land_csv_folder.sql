SELECT file_path, CASE WHEN f.body <> '' THEN 'source_dataset/' || file_path END AS object_key,
    strlen(f.body) AS size_bytes,
    CASE WHEN f.body = '' THEN 'empty' WHEN o.object_key IS NULL THEN 'new' ELSE 'replaced' END AS status
FROM inbox_files f LEFT JOIN raw_objects o ON o.object_key = 'source_dataset/' || file_path
WHERE ends_with(file_path, '.csv') AND NOT contains(file_path, '/')
