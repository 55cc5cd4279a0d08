SELECT l.* REPLACE (
    if(description IS NULL, category_ml, predicted) AS category_ml,
    if(description IS NOT NULL AND (coalesce(category, '') = '' OR pipeline_source = 'parse_email'),
       predicted, category) AS category)
FROM ledger l JOIN {{predict_category}} p ON p.id = l.id
