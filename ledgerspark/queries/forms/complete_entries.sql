SELECT DISTINCT response_id,
       concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                 printf('%x', 8 + ('0x' || h[17])::INT % 4) || h[18:20], h[21:32]) AS id,
       mailbox_id, transaction_type, amount, transaction_date, category, description,
       TIMESTAMP '2024-07-01' AS updated_at, 'log_transaction_form_submission' AS pipeline_source, watch_endpoint
FROM (SELECT *, sha1(from_hex('6ba7b8109dad11d180b400c04fd430c8') || encode('form-response:' || response_id)) AS h
      FROM {{entry_answers}})
JOIN form_responses USING (response_id)
JOIN drive_files ON file_id = form_id
WHERE transaction_type || amount || transaction_date || category || description IS NOT NULL
