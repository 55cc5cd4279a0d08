SELECT id, bool_or(turn IS NULL) AS in_ledger, count(turn) AS records,
       count(DISTINCT log_partition) AS partition_count, count(DISTINCT amount) AS distinct_amounts,
       count(DISTINCT category) AS distinct_categories
FROM (FROM ledger UNION ALL BY NAME FROM {{valid_records}})
GROUP BY id
HAVING count(*) > 1
