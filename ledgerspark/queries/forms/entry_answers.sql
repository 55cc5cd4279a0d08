SELECT response_id,
       max(answer_value) FILTER (WHERE question_id = '5a01c7e2') AS transaction_type,
       max(answer_value) FILTER (WHERE question_id = '0d94b6f3') AS amount,
       max(answer_value) FILTER (WHERE question_id = '63e8a1b4') AS transaction_date,
       max(answer_value) FILTER (WHERE question_id = '2f7c09d5') AS category,
       max(answer_value) FILTER (WHERE question_id = '4b36e8a6') AS description
FROM {{form_answers_flat}}
GROUP BY response_id
