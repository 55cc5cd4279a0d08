WITH changes AS (
    SELECT mailbox_id, record_id, e.message.id AS message_id, unnest(e.message.label_ids) AS label_id, true AS gives
    FROM (SELECT *, unnest(record.messages_added) AS e FROM {{history_records}})
    UNION ALL
    SELECT mailbox_id, record_id, e.message.id, unnest(e.label_ids), true
    FROM (SELECT *, unnest(record.labels_added) AS e FROM {{history_records}})
    UNION ALL
    SELECT mailbox_id, record_id, e.message.id, unnest(e.label_ids), false
    FROM (SELECT *, unnest(record.labels_removed) AS e FROM {{history_records}})
), deleted AS (
    SELECT mailbox_id, e.message.id AS message_id
    FROM (SELECT *, unnest(record.messages_deleted) AS e FROM {{history_records}})
)
SELECT mailbox_id, message_id, label_id, record_id
FROM changes ANTI JOIN deleted USING (mailbox_id, message_id)
WHERE message_id IS NOT NULL AND label_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mailbox_id, message_id, label_id ORDER BY record_id DESC, gives) = 1
    AND gives
