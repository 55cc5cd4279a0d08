SELECT m.message_id, m.mailbox_id, m.received_at, anchor.received_at AS anchor_at
FROM {{mail_listing}} m
LEFT JOIN {{newest_bookmarks}} b ON b.mailbox_id = m.mailbox_id AND b.kind = 'message'
LEFT JOIN {{mail_listing}} anchor ON anchor.mailbox_id = m.mailbox_id AND anchor.message_id = b.mark
WHERE m.message_id IN (SELECT message_id FROM {{mail_label_scan}})
  AND coalesce(m.received_at >= anchor.received_at, true)
