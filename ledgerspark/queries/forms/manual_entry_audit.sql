SELECT DISTINCT response_id, f.mailbox_id, coalesce(p.total, 0) AS picks,
       CASE WHEN e.id IS NULL THEN 'incomplete'
            WHEN p.total IS NULL THEN 'missed'
            WHEN NOT regexp_full_match(amount, ' *[+-]?\d+(\.\d+)? *') THEN 'bad_amount'
            WHEN NOT regexp_full_match(transaction_date, '[A-Za-z]+ \d\d, \d{4}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                 OR try_strptime(transaction_date, ['%B %d, %Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NULL
                THEN 'bad_date'
            ELSE 'logged' END AS status
FROM form_responses
JOIN drive_files f ON file_id = form_id AND f.watch_endpoint = 'manual_entry'
LEFT JOIN {{complete_entries}} e USING (response_id)
LEFT JOIN (SELECT response_id, count(*) AS total FROM {{entry_picks}} GROUP BY ALL) p USING (response_id)
