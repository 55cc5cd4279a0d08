SELECT * FROM ledger
UNION ALL BY NAME
SELECT * EXCLUDE (pipeline_source) FROM {{extract_transactions}} ANTI JOIN ledger USING (id)
