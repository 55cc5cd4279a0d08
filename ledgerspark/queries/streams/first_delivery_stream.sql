SELECT id, log_partition, log_offset, produced_at AS first_produced_at,
       max(produced_at) OVER (PARTITION BY id) AS last_produced_at, count(*) OVER (PARTITION BY id) - 1 AS resends
FROM {{accepted_messages}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY produced_at, log_partition, log_offset) = 1
