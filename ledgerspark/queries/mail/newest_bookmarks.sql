SELECT * FROM bookmarks
QUALIFY row_number() OVER (PARTITION BY mailbox_id, kind ORDER BY updated_at DESC, id DESC) = 1
