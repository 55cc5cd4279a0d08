SELECT message_id,
       replace(regexp_extract_all(body, '(?s)You sent \$([\d,]+\.\d{2}) to (.+?)[\s\pZ]*</td>', 1)[1],
               ',', '')::DOUBLE AS amount,
       regexp_extract_all(body, '(?s)You sent \$([\d,]+\.\d{2}) to (.+?)[\s\pZ]*</td>', 2)[1] AS recipient,
       regexp_extract_all(body, '(?s)Your message.*?<b>[\s\pZ]*(.+?)[\s\pZ]*</b>', 1)[1] AS description,
       received_at::DATE::TIMESTAMP AS transaction_date
FROM {{mail_subject_body}}
JOIN {{mail_route_by_subject}} USING (message_id)
JOIN {{mail_received_time}} USING (message_id)
WHERE kind = 'transfer'
