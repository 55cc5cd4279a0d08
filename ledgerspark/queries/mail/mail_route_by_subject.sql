SELECT message_id, mailbox_id,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN coalesce(subject, '') = '' THEN 'no_subject'
            WHEN subject = 'Credit card transaction exceeds alert limit you set' THEN 'card'
            WHEN regexp_matches(subject, 'You sent \$[\d,]+\.\d{2} to ') THEN 'transfer'
            WHEN subject = 'Receipt: Direct Deposit Received' THEN 'deposit'
            ELSE 'other' END AS kind
FROM {{mail_subject_body}} JOIN {{mail_listing}} USING (message_id)
