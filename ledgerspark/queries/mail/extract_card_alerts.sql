-- DuckDB's \w and \s are ASCII only, so the Unicode classes are spelled out.
SELECT message_id,
       replace(coalesce(regexp_extract_all(body, '(?s)Amount:.*?\*\$([\d,]+\.\d{2})\*', 1)[1],
                        regexp_extract_all(body, '(?s)Amount:.*?<b>\$([\d,]+\.\d{2})</b>', 1)[1]),
               ',', '')::DOUBLE AS amount,
       coalesce(regexp_extract_all(body, '(?s)Date:.*?\*([\pL\pN_]+[\s\pZ]\d{2},[\s\pZ]\d{4})\*', 1)[1],
                regexp_extract_all(body, '(?s)Date:.*?<b>([\pL\pN_]+[\s\pZ]\d{2},[\s\pZ]\d{4})</b>', 1)[1])
           AS date_text,
       coalesce(regexp_extract_all(body, '(?s)Where:[\s\pZ]*\*(.*?)\*', 1)[1],
                regexp_extract_all(body, '(?s)Where:.*?<b>(.*?)</b>', 1)[1]) AS description
FROM {{mail_subject_body}} JOIN {{mail_route_by_subject}} USING (message_id)
WHERE kind = 'card'
