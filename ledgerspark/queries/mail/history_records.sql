SELECT mailbox_id, try_cast(record.id AS BIGINT) AS record_id, record
FROM (SELECT mailbox_id, unnest(history) AS record FROM mail_history)
WHERE regexp_full_match(record.id, '\d+')
