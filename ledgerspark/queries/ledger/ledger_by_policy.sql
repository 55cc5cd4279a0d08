-- A given row is a write of all columns before the first record. Each column ends with its last write.
WITH writes AS (
    SELECT *, unnest(['insert', 'patch', 'upsert', 'by_source']) AS policy
    FROM (SELECT *, 0 AS turn FROM ledger UNION ALL BY NAME FROM {{valid_records}})
)
SELECT policy, id, first(mailbox_id ORDER BY turn) AS mailbox_id,
       last(message_id ORDER BY turn) FILTER (turn = 0 OR 'message_id' IN present) AS message_id,
       last(transaction_type ORDER BY turn) FILTER (turn = 0 OR 'transaction_type' IN present) AS transaction_type,
       last(amount ORDER BY turn) FILTER (turn = 0 OR 'amount' IN present) AS amount,
       last(transaction_date ORDER BY turn) FILTER (turn = 0 OR 'transaction_date' IN present) AS transaction_date,
       last(description ORDER BY turn) FILTER (turn = 0 OR 'description' IN present) AS description,
       last(category_ml ORDER BY turn) FILTER (turn = 0 OR 'category_ml' IN present) AS category_ml,
       last(category ORDER BY turn) FILTER (turn = 0 OR 'category' IN present) AS category,
       last(updated_at ORDER BY turn) FILTER (turn = 0 OR 'updated_at' IN present) AS updated_at,
       last(pipeline_source ORDER BY turn) FILTER (turn = 0 OR 'pipeline_source' IN present) AS pipeline_source
FROM writes
WHERE turn = 0 OR CASE policy WHEN 'insert' THEN inserts WHEN 'patch' THEN NOT from_mail WHEN 'upsert' THEN true
                              WHEN 'by_source' THEN inserts OR NOT from_mail END
GROUP BY policy, id
