SELECT published_at, count(line_id) AS examples, count(*) FILTER (WHERE wins) AS correct,
       avg(wins::INT) AS accuracy, avg(-ln(greatest(probability, 1e-7))) FILTER (WHERE line_id IS NOT NULL) AS loss
FROM (SELECT DISTINCT published_at FROM model_weights)
LEFT JOIN (FROM {{training_csv_load}} JOIN {{class_probabilities}} USING (description, category)) USING (published_at)
GROUP BY published_at
