SELECT log_partition, log_offset, produced_at, mailbox_id,
       j ->> 'id' AS id, j ->> 'description' AS description, j ->> 'category' AS category
FROM (SELECT DISTINCT *, if(json_valid(doc), doc, NULL)::JSON AS j FROM txn_topic)
WHERE json_type(j, 'id') = 'VARCHAR' AND (j ->> 'id') != ''
