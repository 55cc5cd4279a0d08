WITH RECURSIVE charges AS (
    SELECT * FROM ledger JOIN {{tokenised}} USING (description) WHERE isfinite(amount)
), links AS (
    SELECT a.id, b.id AS other
    FROM charges a JOIN charges b USING (mailbox_id, transaction_type, amount)
    WHERE a.id != b.id AND abs(a.transaction_date::DATE - b.transaction_date::DATE) <= 3
      AND list_has_any(a.tokens, b.tokens)
), reach AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
