SELECT id, mailbox_id, message_id, amount, transaction_date, description,
       CASE WHEN mailbox_id NOT IN (SELECT mailbox_id FROM mailboxes) THEN 'unknown_mailbox'
            WHEN message_id NOT IN (SELECT message_id FROM {{mail_label_scan}}) THEN 'unlabelled'
            ELSE 'before_bookmark' END AS cause
FROM {{extract_transactions}}
WHERE id NOT IN (SELECT id FROM ledger UNION ALL SELECT id FROM {{ingest_mail_run}})
