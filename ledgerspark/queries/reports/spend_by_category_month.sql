SELECT mailbox_id, date_trunc('month', transaction_date)::DATE AS month_start, category, count(*) AS transactions,
       sum(if(transaction_type = 'credit' AND isfinite(amount), round(amount * 100), 0))::BIGINT AS spent_cents,
       sum(if(transaction_type = 'debit' AND isfinite(amount), round(amount * 100), 0))::BIGINT AS received_cents
FROM ledger
GROUP BY ALL
