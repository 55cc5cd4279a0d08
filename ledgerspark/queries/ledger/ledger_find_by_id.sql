SELECT DISTINCT record_id AS id, l.id IS NOT NULL AS found, l.* EXCLUDE (id)
FROM {{correction_patches}} LEFT JOIN ledger l ON l.id = record_id
WHERE record_id IS NOT NULL
