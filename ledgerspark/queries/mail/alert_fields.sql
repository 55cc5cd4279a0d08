SELECT message_id, amount, date_text, description,
       if(regexp_full_match(date_text, '[A-Za-z]+ \d\d, \d{4}'), try_strptime(date_text, '%B %d, %Y'), NULL)
           AS transaction_date
FROM (FROM {{extract_card_alerts}} UNION ALL FROM {{extract_deposits}})
UNION ALL
SELECT message_id, amount, 'not needed', description, transaction_date FROM {{extract_transfers}}
