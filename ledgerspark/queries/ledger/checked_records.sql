WITH parsed AS (
    SELECT *, if(json_valid(doc), doc, NULL)::JSON AS j, json_keys(j) AS present,
           list_transform([j ->> 'transaction_date', j ->> 'updated_at'], lambda text: if(
               regexp_full_match(text, '[A-Za-z]+ \d\d, \d{4}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
               try_strptime(text, ['%B %d, %Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), NULL)) AS times
    FROM (SELECT DISTINCT * FROM classified_topic)
)
SELECT log_partition, log_offset, produced_at, mailbox_id, doc, present,
       row_number() OVER (ORDER BY produced_at, log_partition, log_offset) AS turn,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(j, 'id') IS DISTINCT FROM 'VARCHAR' OR (j ->> 'id') = '' THEN 'no_id'
            WHEN NOT list_has_all(['id', 'message_id', 'transaction_type', 'amount', 'transaction_date',
                                   'description', 'category_ml', 'category', 'updated_at', 'pipeline_source'],
                                  present) THEN 'unknown_key'
            WHEN json_type(j, 'amount') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                 AND NOT regexp_full_match(j ->> 'amount', ' *[+-]?\d+(\.\d+)? *') THEN 'bad_amount'
            WHEN (j ->> 'transaction_date') IS NOT NULL AND times[1] IS NULL THEN 'bad_date'
            WHEN (j ->> 'updated_at') IS NOT NULL AND times[2] IS NULL THEN 'bad_date'
            ELSE 'valid' END AS status,
       j ->> 'id' AS id, j ->> 'message_id' AS message_id, j ->> 'transaction_type' AS transaction_type,
       try_cast(j ->> 'amount' AS DOUBLE) AS amount, times[1] AS transaction_date,
       j ->> 'description' AS description, j ->> 'category_ml' AS category_ml, j ->> 'category' AS category,
       times[2] AS updated_at, j ->> 'pipeline_source' AS pipeline_source
FROM parsed
