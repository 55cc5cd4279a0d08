SELECT description, published_at, category AS predicted, probability AS confidence,
       published_at = (SELECT max(published_at) FROM model_weights) AS newest
FROM {{class_probabilities}}
WHERE wins
