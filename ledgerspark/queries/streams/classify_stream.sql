SELECT log_partition, log_offset, mailbox_id, id, description, predicted AS category_ml,
       coalesce(nullif(category, ''), predicted) AS category
FROM {{accepted_messages}} LEFT JOIN (FROM {{predictions}} WHERE newest) USING (description)
