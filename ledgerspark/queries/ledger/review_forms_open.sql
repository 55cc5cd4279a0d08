SELECT form_id, mailbox_id, created_at, record_id
FROM {{correction_patches}} JOIN drive_files ON file_id = form_id
UNION ALL
SELECT id, mailbox_id, TIMESTAMP '2024-07-01', nullif(regexp_extract(question, 'Record ID: "(.*?)"', 1), '')
FROM {{review_requests}}
WHERE id NOT IN (SELECT file_id FROM drive_files)
