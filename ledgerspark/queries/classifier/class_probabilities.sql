WITH terms AS (
    SELECT description, published_at, class_num, weight
    FROM (SELECT description, unnest(tokens) AS token FROM {{tokenised}}) JOIN model_weights USING (token)
    UNION ALL
    SELECT *, unnest(range(9)), 0
    FROM (SELECT description, unnest((SELECT list(DISTINCT published_at) FROM model_weights)) FROM {{tokenised}})
), scores AS (
    SELECT description, published_at, class_num, category, sum(weight) AS score,
           exp((sum(weight) - max(sum(weight)) OVER (PARTITION BY description, published_at)) / 1000) AS odds
    FROM terms JOIN {{classes}} USING (class_num)
    GROUP BY description, published_at, class_num, category
)
SELECT description, published_at, category, odds / sum(odds) OVER (PARTITION BY description, published_at) AS probability,
       row_number() OVER (PARTITION BY description, published_at ORDER BY score DESC, class_num) = 1 AS wins
FROM scores
