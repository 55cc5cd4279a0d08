SELECT * FROM {{ledger_apply_batch}}
