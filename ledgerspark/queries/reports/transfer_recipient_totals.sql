SELECT mailbox_id, recipient, count(*) AS transfers, sum(round(amount * 100))::BIGINT AS sent_cents,
       min(transaction_date)::DATE AS first_date, max(transaction_date)::DATE AS last_date
FROM {{extract_transfers}} JOIN {{mail_listing}} USING (message_id)
WHERE recipient IS NOT NULL
GROUP BY ALL
