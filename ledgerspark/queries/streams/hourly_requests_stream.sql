SELECT endpoint, date_trunc('hour', arrived_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status = 'no_message') AS no_message,
       count(*) FILTER (WHERE status = 'invalid_format') AS invalid_format,
       count(*) FILTER (WHERE status = 'bad_content') AS bad_content
FROM push_envelopes JOIN {{envelope_decode}} USING (request_id, endpoint)
GROUP BY ALL
