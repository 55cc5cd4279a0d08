SELECT request_id, response_id
FROM {{envelope_decode}} e
JOIN push_envelopes USING (request_id)
JOIN form_responses USING (form_id)
WHERE e.endpoint = 'manual_entry' AND try_cast(last_submitted AS TIMESTAMP) <= arrived_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_submitted DESC, list_pos, response_id) = 1
