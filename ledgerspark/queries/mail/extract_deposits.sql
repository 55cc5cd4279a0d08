SELECT message_id,
       replace(regexp_extract_all(
           body, replace('(?s)Amount:.*?<td.*?>\s*\$\s*</td>\s*<td.*?>\s*([\d,]+\.\d{2})\s*</td>', '\s', '[\s\pZ]'),
           1)[1], ',', '')::DOUBLE AS amount,
       regexp_extract_all(
           body, replace('(?s)On:.*?<td.*?>\s*([\pL\pN_]+\s\d{2},\s\d{4})\s*</td>', '\s', '[\s\pZ]'), 1)[1]
           AS date_text,
       'Sender: ' || regexp_extract_all(body, '(?s)From:.*?<td.*?>[\s\pZ]*(.+?)[\s\pZ]*</td>', 1)[1] AS description
FROM {{mail_subject_body}} JOIN {{mail_route_by_subject}} USING (message_id)
WHERE kind = 'deposit'
