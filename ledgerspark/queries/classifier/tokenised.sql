SELECT description, regexp_extract_all(
           translate(regexp_replace(description, '[[:punct:]]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^[:space:]]+') AS tokens
FROM (SELECT description FROM ledger
      UNION SELECT description FROM {{accepted_messages}}
      UNION SELECT description FROM {{training_csv_load}})
WHERE description IS NOT NULL
