WITH chosen AS (
    SELECT DISTINCT message_id, payload.body.data AS own, payload.mime_parts[1].body.data AS part,
           translate(coalesce(own, part), '-_+/=', '+/!!') AS digits
    FROM mail_messages
)
SELECT message_id,
       CASE WHEN own IS NOT NULL THEN 'body' WHEN part IS NOT NULL THEN 'first_part' ELSE 'none' END AS origin,
       try(decode(from_base64(digits || repeat('=', 3 - (length(digits) + 3) % 4)))) AS body
FROM chosen
