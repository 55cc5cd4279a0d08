SELECT * FROM ledger
WHERE category = 'Living Expenses' AND amount >= 100 AND date_trunc('quarter', transaction_date) = DATE '2024-01-01'
