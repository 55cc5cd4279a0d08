SELECT DISTINCT message_id, mailbox_id, list_pos, received_at
FROM mail_messages JOIN {{mail_received_time}} USING (message_id)
