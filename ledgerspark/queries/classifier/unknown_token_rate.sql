SELECT produced_at::DATE AS produced_on, count(*) AS messages, sum(len(token_ids))::BIGINT AS tokens,
       sum(len(list_filter(token_ids, lambda n: n = 1)))::BIGINT AS unknown_tokens,
       unknown_tokens / nullif(tokens, 0) AS unknown_rate,
       count(*) FILTER (WHERE coalesce(list_max(token_ids), 1) = 1) AS blind_messages
FROM {{sequence_encode}} JOIN {{accepted_messages}} USING (log_partition, log_offset)
WHERE token_ids IS NOT NULL
GROUP BY produced_on
