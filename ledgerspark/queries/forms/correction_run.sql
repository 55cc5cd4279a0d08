WITH turns AS (
    SELECT form_id, arrived_at, request_id
    FROM {{envelope_decode}} e JOIN push_envelopes USING (request_id)
    WHERE e.endpoint = 'correction' AND status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY arrived_at, request_id) = 1
), acts AS (
    SELECT record_id AS id, first(mailbox_id ORDER BY arrived_at, request_id) AS owner,
           last(category ORDER BY arrived_at, request_id) AS answer
    FROM turns JOIN {{correction_patches}} USING (form_id) JOIN drive_files ON file_id = form_id
    WHERE status = 'ok'
    GROUP BY record_id
)
SELECT id, coalesce(mailbox_id, owner) AS mailbox_id, message_id, transaction_type, amount, transaction_date,
       description, category_ml, coalesce(answer, category) AS category, updated_at,
       if(answer IS NULL, pipeline_source, 'process_transaction_categorization_form_submission') AS pipeline_source
FROM ledger FULL JOIN acts USING (id)
