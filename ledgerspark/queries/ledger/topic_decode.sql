SELECT log_partition, log_offset, status, id, message_id, transaction_type, amount, transaction_date, description,
       category_ml, category, updated_at, pipeline_source, array_to_string(list_sort(present), ',') AS present_keys
FROM (SELECT log_partition, log_offset, status FROM {{checked_records}})
LEFT JOIN {{valid_records}} USING (log_partition, log_offset)
