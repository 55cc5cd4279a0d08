SELECT date_trunc('month', transaction_date)::DATE AS month_start, pipeline_source, count(*) AS transactions,
       count(nullif(category, '') = nullif(category_ml, '')) AS compared,
       count(*) FILTER (WHERE nullif(category, '') = category_ml) AS agreed,
       agreed / nullif(compared, 0) AS agreement
FROM ledger
GROUP BY month_start, pipeline_source
