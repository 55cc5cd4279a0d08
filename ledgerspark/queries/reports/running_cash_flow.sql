WITH flows AS (
    SELECT mailbox_id, transaction_date::DATE AS day, round(amount * 100)::BIGINT AS cents,
           if(transaction_type = 'credit', cents, 0) AS spent, cents - 2 * spent AS net
    FROM ledger
    WHERE transaction_date IS NOT NULL AND isfinite(amount) AND transaction_type IN ('credit', 'debit')
)
SELECT mailbox_id, flow_date, sum(if(day = flow_date, net, 0))::BIGINT AS net_cents, sum(net)::BIGINT AS balance_cents,
       sum(if(flow_date - day < 30, spent, 0))::BIGINT AS spent_30d_cents
FROM (SELECT DISTINCT mailbox_id, day AS flow_date FROM flows) JOIN flows USING (mailbox_id)
WHERE day <= flow_date
GROUP BY ALL
