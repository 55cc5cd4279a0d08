SELECT b.mailbox_id, count(p.message_id) AS pending, count(t.id) AS extracted, count(r.reason) AS rejected,
       pending - extracted - rejected AS skipped,
       first(r.message_id ORDER BY m.list_pos, r.message_id) FILTER (WHERE r.reason IS NOT NULL) AS first_reject,
       date_diff('second', max(p.anchor_at), max(p.received_at)) AS lag_seconds
FROM mailboxes b
LEFT JOIN {{mail_since_bookmark}} p ON p.mailbox_id = b.mailbox_id
LEFT JOIN {{mail_listing}} m ON m.message_id = p.message_id
LEFT JOIN {{extract_transactions}} t ON t.message_id = p.message_id
LEFT JOIN {{extract_rejects}} r ON r.message_id = p.message_id
GROUP BY b.mailbox_id
