SELECT a.*, m.message_id IS NOT NULL AS found, b.body
FROM {{history_added_messages}} a
LEFT JOIN {{mail_listing}} m ON m.mailbox_id = a.mailbox_id AND m.message_id = a.message_id
LEFT JOIN {{mail_first_part_body}} b ON b.message_id = m.message_id
