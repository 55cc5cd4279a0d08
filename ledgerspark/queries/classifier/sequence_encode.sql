WITH encoded AS (
    SELECT description, list(coalesce(token_id, 1) ORDER BY place) AS ids
    FROM (SELECT description, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM {{tokenised}})
    LEFT JOIN {{vocabulary_build}} USING (token)
    GROUP BY description
)
SELECT log_partition, log_offset, id, if(description IS NULL, NULL, coalesce(ids, [])) AS token_ids
FROM {{accepted_messages}} LEFT JOIN encoded USING (description)
