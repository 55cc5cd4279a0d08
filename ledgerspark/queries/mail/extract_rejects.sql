WITH failed AS (
    SELECT r.*, if(f.message_id IS NULL, NULL, nullif(concat_ws(',',
               if(amount IS NULL, 'amount', NULL),
               if(date_text IS NULL, 'date_text', NULL),
               if(description IS NULL, 'description', NULL)), '')) AS missing
    FROM {{mail_route_by_subject}} r LEFT JOIN {{alert_fields}} f ON f.message_id = r.message_id
    WHERE kind != 'other' AND r.message_id NOT IN (SELECT message_id FROM {{extract_transactions}})
)
SELECT message_id, mailbox_id, kind,
       CASE WHEN kind IN ('unreadable', 'no_subject') THEN kind
            WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN kind = 'transfer' THEN 'no_received_time'
            ELSE 'bad_date' END AS reason,
       missing
FROM failed
