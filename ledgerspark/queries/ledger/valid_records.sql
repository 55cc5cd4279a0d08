SELECT * EXCLUDE (status), pipeline_source IS NOT DISTINCT FROM 'parse_email' AS from_mail,
       turn = min(turn) OVER (PARTITION BY id) AND id NOT IN (SELECT id FROM ledger) AS inserts
FROM {{checked_records}}
WHERE status = 'valid'
