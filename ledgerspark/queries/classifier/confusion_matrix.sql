WITH counts AS (
    SELECT category, predicted, count(line_id) AS examples
    FROM (SELECT category, unnest((SELECT list(category) FROM {{classes}})) AS predicted FROM {{classes}})
    LEFT JOIN (FROM {{training_csv_load}} JOIN {{predictions}} USING (description) WHERE newest)
        USING (category, predicted)
    GROUP BY ALL
)
SELECT category AS actual_category, predicted AS predicted_category, examples,
       examples / nullif(sum(examples) OVER (PARTITION BY category), 0) AS share_of_actual,
       examples / nullif(sum(examples) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM counts
