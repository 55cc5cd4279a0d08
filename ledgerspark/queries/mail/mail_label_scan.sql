SELECT DISTINCT message_id, mailbox_id, thread_id
FROM mail_messages JOIN mailboxes USING (mailbox_id)
WHERE list_has_all(
    coalesce(label_ids, []),
    list_filter(string_split(coalesce(watch_labels, ''), ','), lambda label: label != ''))
