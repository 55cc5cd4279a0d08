-- The newest model's prediction for the descriptions that the two flows publish.
WITH occurrences AS (
    SELECT description, unnest(regexp_extract_all(
        translate(regexp_replace(description, '[[:punct:]]', '', 'g'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^[:space:]]+') || [NULL]) AS token
    FROM (SELECT description FROM {{ingest_mail_run}} UNION SELECT description FROM {{manual_entry_run}})
), scores AS (
    SELECT description, class_num, coalesce(sum(weight), 0) AS score
    FROM (SELECT *, unnest(range(9)) AS class_num FROM occurrences)
    LEFT JOIN (FROM model_weights QUALIFY published_at = max(published_at) OVER ()) USING (token, class_num)
    GROUP BY ALL
)
SELECT description, first(category ORDER BY score DESC, class_num) AS predicted
FROM scores JOIN {{classes}} USING (class_num)
GROUP BY description
