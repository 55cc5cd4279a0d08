SELECT published_at, old_category, predicted AS new_category, count(*) AS transactions,
       count(*) FILTER (WHERE category = old_category) AS old_right,
       count(*) FILTER (WHERE category = predicted) AS new_right
FROM ledger
JOIN (SELECT *, lag(predicted) OVER (PARTITION BY description ORDER BY published_at) AS old_category
      FROM {{predictions}}) USING (description)
WHERE old_category IS NOT NULL
GROUP BY ALL
