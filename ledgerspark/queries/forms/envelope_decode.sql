WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS j, endpoint IN ('manual_entry', 'correction') AS of_form,
           if(json_type(j, '$.message.attributes.formId') = 'VARCHAR',
              nullif(j ->> '$.message.attributes.formId', ''), NULL) AS form,
           if(json_type(j, '$.message.data') = 'VARCHAR',
              try(decode(from_base64(j ->> '$.message.data'))), NULL) AS data
    FROM push_envelopes
)
SELECT request_id, endpoint,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*')
                 OR json(j)::VARCHAR IN ('null', 'false', '0', '0.0', '{}', '[]', '""') THEN 'no_message'
            WHEN json_type(j, '$.message') IS NULL THEN 'invalid_format'
            WHEN if(of_form, form, data) IS NULL THEN 'bad_content'
            ELSE 'ok' END AS status,
       if(of_form, form, NULL) AS form_id, if(of_form, NULL, data) AS data_text
FROM parsed
