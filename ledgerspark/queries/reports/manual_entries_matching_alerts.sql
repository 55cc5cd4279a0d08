SELECT hand.id AS manual_id, mail.id AS mail_id,
       abs(hand.transaction_date::DATE - mail.transaction_date::DATE)::INT AS days_apart,
       count(*) OVER (PARTITION BY hand.id) AS candidates
FROM ledger hand JOIN ledger mail USING (mailbox_id, transaction_type, amount)
WHERE hand.pipeline_source = 'log_transaction_form_submission' AND hand.message_id IS NULL
  AND mail.message_id IS NOT NULL AND isfinite(amount) AND days_apart <= 3
QUALIFY row_number() OVER (PARTITION BY hand.id ORDER BY days_apart, mail.id) = 1
