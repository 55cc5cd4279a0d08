SELECT log_partition, log_offset, v.id,
       CASE WHEN v.id IS NULL THEN 'error' WHEN inserts THEN 'inserted'
            WHEN from_mail THEN 'failed to insert duplicate record' ELSE 'updated' END AS status
FROM {{checked_records}} LEFT JOIN {{valid_records}} v USING (log_partition, log_offset)
