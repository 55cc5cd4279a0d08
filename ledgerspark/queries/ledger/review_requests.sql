SELECT id, mailbox_id, 'Categorize "' || coalesce(description, 'None') || '" Transaction' AS subject,
       'A transaction was recorded with the following details. It was automatically assigned to the following'
           || ' category: "' || coalesce(category_ml, 'None')
           || '". If this is inaccurate, please assign an appropriate category.' || chr(9)
           || 'Record ID: "' || id
           || '"; Message ID: "' || coalesce(message_id, 'None')
           || '"; Transaction Type: "' || coalesce(transaction_type, 'None')
           || '"; Transaction Date: "' || coalesce(doc ->> 'transaction_date', 'None')
           || '"; Description: "' || coalesce(description, 'None')
           || '"; Amount: "' || coalesce(regexp_extract_all(doc, '"amount": *(-?\d[\d.eE+-]*)', 1)[-1],
                                         doc ->> 'amount', 'None')
           || '"' AS question,
       'Living Expenses|Food|Transportation|Healthcare|Savings & Investments|Entertainment|Education|Travel'
           || '|Personal & Miscellaneous' AS choices
FROM {{valid_records}}
WHERE inserts AND from_mail
