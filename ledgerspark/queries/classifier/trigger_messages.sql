SELECT log_partition, log_offset, id AS transaction_id, category_ml AS category,
       json_object('transaction_id', id, 'category', category_ml)::VARCHAR AS trigger_json
FROM {{classify_stream}}
