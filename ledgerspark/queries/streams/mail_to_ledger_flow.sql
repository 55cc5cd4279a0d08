SELECT * FROM ledger
UNION ALL BY NAME
SELECT * EXCLUDE (category, predicted), predicted AS category_ml, predicted AS category
FROM {{ingest_mail_run}} JOIN {{flow_predictions}} USING (description) ANTI JOIN ledger USING (id)
