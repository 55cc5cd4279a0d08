WITH newest AS (
    SELECT r.mailbox_id, max(record_id)::VARCHAR AS newest_id,
           sha1(from_hex('6ba7b8109dad11d180b400c04fd430c8')
                || encode(r.mailbox_id || '/' || newest_id || '-2024-07-01 00:00:00+0000')) AS h
    FROM {{history_records}} r
    LEFT JOIN {{newest_bookmarks}} b ON b.mailbox_id = r.mailbox_id AND b.kind = 'history'
    WHERE record_id >= if(regexp_full_match(b.mark, '\d+'), try_cast(b.mark AS HUGEINT), 0)
    GROUP BY r.mailbox_id
), added AS (
    SELECT concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                     printf('%x', 8 + ('0x' || h[17])::INT % 4) || h[18:20], h[21:32]) AS id,
           mailbox_id, 'history', newest_id, TIMESTAMP '2024-07-01'
    FROM newest
)
SELECT * FROM bookmarks
UNION ALL
SELECT * FROM added ANTI JOIN bookmarks USING (id)
