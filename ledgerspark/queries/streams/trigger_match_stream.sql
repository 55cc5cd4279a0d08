WITH announcements AS (
    SELECT j ->> 'transaction_id' AS announced, arrived_at
    FROM (SELECT *, if(json_valid(data_text), data_text, NULL)::JSON AS j FROM {{envelope_decode}})
    JOIN push_envelopes USING (request_id, endpoint)
    WHERE endpoint = 'writer' AND json_type(j, 'transaction_id') = 'VARCHAR'
)
SELECT log_partition, log_offset, id, count(arrived_at) AS triggers, min(arrived_at) AS first_trigger_at
FROM {{valid_records}}
LEFT JOIN announcements ON announced = id AND arrived_at BETWEEN produced_at AND produced_at + INTERVAL 10 MINUTE
WHERE category_ml IS NOT NULL
GROUP BY ALL
