SELECT description, category, class_num, count(*) AS examples FROM {{training_set_from_ledger}} GROUP BY ALL
