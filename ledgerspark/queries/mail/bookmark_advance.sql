WITH latest AS (
    SELECT m.mailbox_id, message_id AS mark,
           sha1(from_hex('6ba7b8109dad11d180b400c04fd430c8') || encode(mark || '-2024-07-01 00:00:00+0000')) AS h
    FROM {{mail_listing}} m SEMI JOIN {{mail_since_bookmark}} USING (message_id)
    WHERE received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mailbox_id ORDER BY received_at DESC, list_pos DESC, mark DESC) = 1
), added AS (
    SELECT concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                     printf('%x', 8 + ('0x' || h[17])::INT % 4) || h[18:20], h[21:32]) AS id,
           mailbox_id, 'message', mark, TIMESTAMP '2024-07-01'
    FROM latest
)
SELECT * FROM bookmarks
UNION ALL
SELECT * FROM added ANTI JOIN bookmarks USING (id)
