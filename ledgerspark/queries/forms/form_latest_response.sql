SELECT form_id, response_id, last_submitted, answers, count(*) OVER (PARTITION BY form_id) AS responses
FROM (SELECT DISTINCT * FROM form_responses)
QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY last_submitted DESC, list_pos, response_id) = 1
