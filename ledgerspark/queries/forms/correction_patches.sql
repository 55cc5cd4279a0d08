SELECT file_id AS form_id, nullif(regexp_extract(questions[1].title, 'Record ID: "(.*?)"', 1), '') AS record_id,
       r.response_id, a.answer_value AS category,
       CASE WHEN r.response_id IS NULL THEN 'no_response'
            WHEN category IS NULL THEN 'no_answer'
            WHEN record_id IS NULL THEN 'no_record_id'
            ELSE 'ok' END AS status
FROM drive_files
LEFT JOIN {{form_latest_response}} r ON r.form_id = file_id
LEFT JOIN {{form_answers_flat}} a ON a.response_id = r.response_id AND a.answer_pos = 1
WHERE watch_endpoint = 'correction'
