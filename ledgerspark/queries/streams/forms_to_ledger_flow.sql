SELECT response_id, id, mailbox_id, NULL::VARCHAR AS message_id, transaction_type,
       try_cast(amount AS DOUBLE) AS amount, typed_date AS transaction_date, description, predicted AS category_ml,
       coalesce(nullif(category, ''), predicted) AS category, updated_at, pipeline_source
FROM (SELECT *, try_strptime(transaction_date, ['%B %d, %Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS typed_date
      FROM {{manual_entry_run}})
JOIN {{flow_predictions}} USING (description)
WHERE regexp_full_match(amount, ' *[+-]?\d+(\.\d+)? *') AND typed_date IS NOT NULL
  AND regexp_full_match(transaction_date, '[A-Za-z]+ \d\d, \d{4}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
