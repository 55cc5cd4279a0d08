SELECT * EXCLUDE (policy)
FROM {{ledger_by_policy}}
JOIN (SELECT id, if(bool_or(inserts), 'inserted', 'updated') AS status, count(*) AS records
      FROM {{valid_records}} GROUP BY id) USING (id)
WHERE policy = 'upsert'
