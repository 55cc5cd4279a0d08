SELECT concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                 printf('%x', 8 + ('0x' || h[17])::INT % 4) || h[18:20], h[21:32]) AS id,
       mailbox_id, message_id, if(kind = 'deposit', 'debit', 'credit') AS transaction_type,
       amount, transaction_date, description, NULL::VARCHAR AS category,
       TIMESTAMP '2024-07-01' AS updated_at, 'parse_email' AS pipeline_source
FROM (SELECT *, sha1(from_hex('6ba7b8109dad11d180b400c04fd430c8') || encode(message_id)) AS h FROM {{alert_fields}})
JOIN {{mail_route_by_subject}} USING (message_id)
WHERE amount IS NOT NULL AND description IS NOT NULL AND transaction_date IS NOT NULL
