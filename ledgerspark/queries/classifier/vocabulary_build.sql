SELECT 1 + row_number() OVER (ORDER BY count(*) DESC, token) AS token_id, token, count(*) AS occurrences
FROM (SELECT unnest(tokens) AS token FROM ledger JOIN {{tokenised}} USING (description))
GROUP BY token
UNION ALL VALUES (0, '', 0), (1, '[UNK]', 0)
