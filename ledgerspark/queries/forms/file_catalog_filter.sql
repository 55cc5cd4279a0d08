SELECT file_id, file_name, mime_type, created_at
FROM drive_files
WHERE mime_type = 'application/x-form' AND file_name = 'Log a transaction' AND created_at < TIMESTAMP '2024-05-14'
