SELECT l.*, array_to_string(tokens, ' ') AS merchant
FROM ledger l JOIN {{tokenised}} t ON t.description = l.description
WHERE len(tokens) > 0
