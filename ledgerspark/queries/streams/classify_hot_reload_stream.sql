WITH versioned AS (
    SELECT *, coalesce((SELECT max(w.published_at) FROM model_weights w WHERE w.published_at <= produced_at),
                       (SELECT min(w.published_at) FROM model_weights w)) AS published_at
    FROM {{accepted_messages}}
)
SELECT log_partition, log_offset, id, published_at AS model_published_at, predicted AS category_ml,
       coalesce(nullif(category, ''), predicted) AS category
FROM versioned LEFT JOIN {{predictions}} USING (description, published_at)
