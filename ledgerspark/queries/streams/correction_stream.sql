WITH winners AS (
    SELECT record_id AS id, mailbox_id AS owner, answer_value AS answer
    FROM form_responses
    JOIN {{form_answers_flat}} USING (response_id, form_id)
    JOIN (SELECT form_id, record_id FROM {{correction_patches}}) USING (form_id)
    JOIN drive_files ON file_id = form_id
    WHERE answer_pos = 1 AND answer_value IS NOT NULL AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY last_submitted DESC, list_pos, response_id) = 1
)
SELECT id, coalesce(mailbox_id, owner) AS mailbox_id, message_id, transaction_type, amount, transaction_date,
       description, category_ml, coalesce(answer, category) AS category, updated_at,
       if(answer IS NULL, pipeline_source, 'process_transaction_categorization_form_submission') AS pipeline_source
FROM ledger FULL JOIN winners USING (id)
