SELECT DISTINCT a.mailbox_id, record_id, entry.message.id AS message_id
FROM (SELECT mailbox_id, record_id, unnest(record.messages_added) AS entry FROM {{history_records}}) a
LEFT JOIN {{newest_bookmarks}} b ON b.mailbox_id = a.mailbox_id AND b.kind = 'history'
WHERE list_contains(entry.message.label_ids, 'Label_11')
  AND entry.message.id IS NOT NULL
  AND record_id >= if(regexp_full_match(b.mark, '\d+'), try_cast(b.mark AS HUGEINT), 0)
