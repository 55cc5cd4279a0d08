-- Works on the text form of a BLOB, in which a byte above 127 reads \xNN.
-- It knows well-formed UTF-8, Latin-1 and ASCII only.
WITH encoded AS (
    SELECT DISTINCT message_id, translate(raw_mime, '-_+/=', '+/!!') AS digits FROM mail_messages
), messages AS (
    SELECT message_id,
           try(from_base64(digits || repeat('=', 3 - (length(digits) + 3) % 4)))::VARCHAR AS escaped,
           replace(replace(replace(replace(escaped, '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)),
                   '\x22', '"') AS whole,
           regexp_extract(whole, '^(?:(?:[ \t]|[!-9;-~]*:).*\n?)*') AS head,
           regexp_extract(head, '(?im)^content-type: *multipart/.*boundary="([^"]*)"', 1) AS boundary
    FROM encoded
), entities AS (
    SELECT message_id, unnest(parts) AS entity, generate_subscripts(parts, 1) AS place
    FROM (SELECT message_id, if(boundary = '', [whole],
                 regexp_split_to_array(whole, '\r?\n--' || regexp_escape(boundary) || '(--)?(\r?\n|$)')[2:-2]) AS parts
          FROM messages)
), texts AS (
    SELECT message_id, place,
           regexp_extract(head, '(?im)^content-type: *(.*)', 1) AS declared,
           regexp_replace(entity[length(head) + 1:], '^\r?\n', '') AS content
    FROM (SELECT *, regexp_extract(entity, '^(?:(?:[ \t]|[!-9;-~]*:).*\n?)*') AS head FROM entities)
    WHERE declared NOT LIKE '%/%' OR declared ILIKE 'text/%'
    UNION ALL
    SELECT message_id, 0, '', regexp_extract_all(head, '(?im)^subject:[ \t]*([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)', 1)[1]
    FROM messages
), decoded AS (
    SELECT message_id, place,
           CASE WHEN declared ILIKE '%utf-8%' OR content = '' THEN try(decode(content::BLOB))
                ELSE list_aggregate(list_transform(regexp_extract_all(content, '\\x..|[^\\]+'), lambda piece:
                    CASE WHEN piece[1] != '\' THEN piece
                         WHEN piece < '\x80' OR declared ILIKE '%iso-8859-1%' THEN chr(('0' || piece[2:])::INT)
                         ELSE chr(65533) END), 'string_agg', '')
           END AS text
    FROM texts
)
SELECT message_id, whole IS NOT NULL AS readable,
       max(text) FILTER (WHERE place = 0) AS subject,
       if(readable, coalesce(string_agg(text, '' ORDER BY place) FILTER (WHERE place > 0), ''), NULL) AS body
FROM messages LEFT JOIN decoded USING (message_id)
GROUP BY message_id, readable
