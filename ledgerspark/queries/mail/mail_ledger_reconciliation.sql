SELECT coalesce(l.id, m.id) AS id, coalesce(l.mailbox_id, m.mailbox_id) AS mailbox_id,
       CASE WHEN l.id IS NULL THEN 'not_in_ledger'
            WHEN m.id IS NULL THEN 'no_mail'
            WHEN l.amount IS DISTINCT FROM m.amount THEN 'amount_differs'
            WHEN l.transaction_date::DATE IS DISTINCT FROM m.transaction_date::DATE THEN 'date_differs'
            ELSE 'same' END AS status,
       m.amount AS mail_amount, l.amount AS ledger_amount
FROM {{extract_transactions}} m FULL JOIN (FROM ledger WHERE message_id IS NOT NULL) l ON l.id = m.id
