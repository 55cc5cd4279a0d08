SELECT id, address AS recipient, subject,
       'The transaction "' || coalesce(description, 'None') || '" was automatically categorized as "'
           || coalesce(category_ml, 'None') || '".' || chr(10) || chr(10)
           || 'If this is inaccurate, please visit the following link to reassign the appropriate category: '
           || chr(10) || 'https://forms.example/d/' || id || '/viewform?edit_requested=true' AS body
FROM {{review_requests}} JOIN {{valid_records}} USING (id, mailbox_id) LEFT JOIN mailboxes USING (mailbox_id)
WHERE inserts
