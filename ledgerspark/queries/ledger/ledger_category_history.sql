WITH writes AS (
    SELECT id, 0 AS turn, category, NULL::TIMESTAMP AS valid_from FROM ledger
    UNION ALL
    SELECT id, turn, category, produced_at FROM {{valid_records}}
    WHERE inserts OR (NOT from_mail AND 'category' IN present)
), starts AS (
    SELECT * FROM writes
    WINDOW by_turn AS (PARTITION BY id ORDER BY turn)
    QUALIFY row_number() OVER by_turn = 1 OR category IS DISTINCT FROM lag(category) OVER by_turn
)
SELECT id, row_number() OVER by_turn AS revision, category, valid_from, lead(valid_from) OVER by_turn AS valid_to
FROM starts
WINDOW by_turn AS (PARTITION BY id ORDER BY turn)
