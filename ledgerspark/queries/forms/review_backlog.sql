SELECT f.mailbox_id, count(*) AS forms,
       count(*) FILTER (WHERE status = 'no_response') AS waiting,
       count(*) FILTER (WHERE status = 'ok') AS answered,
       forms - waiting - answered AS broken,
       count(*) FILTER (WHERE status = 'ok' AND p.category != l.category_ml) AS overruled,
       min(created_at) FILTER (WHERE status = 'no_response') AS oldest_waiting
FROM {{correction_patches}} p JOIN drive_files f ON file_id = form_id LEFT JOIN ledger l ON l.id = record_id
GROUP BY f.mailbox_id
