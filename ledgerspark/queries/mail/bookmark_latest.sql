SELECT mailbox_id, kind, mark, updated_at
FROM (SELECT mailbox_id, unnest(['message', 'history']) AS kind FROM mailboxes)
LEFT JOIN {{newest_bookmarks}} USING (mailbox_id, kind)
