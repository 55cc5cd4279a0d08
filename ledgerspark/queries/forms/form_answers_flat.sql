SELECT DISTINCT response_id, question_id, form_id, list_position(json_keys(j), question_id)::INT AS answer_pos,
       j ->> ('/' || question_id || '/textAnswers/answers/0/value') AS answer_value
FROM (SELECT *, unnest(json_keys(j)) AS question_id
      FROM (SELECT *, if(json_valid(answers), answers, NULL)::JSON AS j FROM form_responses))
