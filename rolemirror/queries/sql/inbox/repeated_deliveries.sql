SELECT file_id, file_name, kind, min(file_id) OVER (PARTITION BY kind, file_text) AS first_file_id
FROM inbox_files
WHERE file_text IS NOT NULL
QUALIFY file_id > first_file_id
