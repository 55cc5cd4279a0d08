SELECT * FROM {{extract_transactions}} SEMI JOIN {{mail_since_bookmark}} USING (message_id)
