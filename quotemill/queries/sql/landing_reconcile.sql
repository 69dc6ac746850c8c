WITH downloaded AS (
    SELECT file_path AS file_name, body FROM inbox_files
    WHERE ends_with(file_path, '.csv') AND NOT contains(file_path, '/')
), stored AS (
    SELECT substr(object_key, 16) AS file_name, body FROM raw_objects WHERE starts_with(object_key, 'source_dataset/')
)
SELECT file_name, strlen(d.body) AS folder_bytes, strlen(s.body) AS zone_bytes,
    CASE WHEN d.body IS NULL THEN 'extra' WHEN d.body = '' THEN 'empty' WHEN s.body IS NULL THEN 'missing'
        WHEN d.body = s.body THEN 'landed' ELSE 'changed' END AS status
FROM downloaded d FULL JOIN stored s USING (file_name)
