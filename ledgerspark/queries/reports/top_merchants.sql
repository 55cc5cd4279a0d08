SELECT mailbox_id, row_number() OVER (PARTITION BY mailbox_id ORDER BY spent_cents DESC, merchant)::INT AS place,
       merchant, transactions, spent_cents
FROM (SELECT mailbox_id, merchant, count(*) AS transactions, sum(round(amount * 100))::BIGINT AS spent_cents
      FROM {{merchant_rows}} WHERE transaction_type = 'credit' AND isfinite(amount) GROUP BY ALL)
QUALIFY place <= 5
