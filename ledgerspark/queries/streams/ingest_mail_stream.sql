SELECT * FROM {{extract_transactions}} SEMI JOIN {{mail_label_scan}} USING (message_id)
