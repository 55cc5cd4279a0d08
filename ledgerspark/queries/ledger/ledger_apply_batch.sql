SELECT * EXCLUDE (policy) FROM {{ledger_by_policy}} WHERE policy = 'by_source'
