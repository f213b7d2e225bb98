SELECT department_id, count(*) AS full_purchases, count(*) FILTER (drawn) AS sample_purchases,
       count(DISTINCT product_id) AS full_products, count(DISTINCT product_id) FILTER (drawn) AS sample_products,
       full_purchases / sum(full_purchases) OVER () AS full_share,
       sample_purchases / nullif(sum(sample_purchases) OVER (), 0) AS sample_share
FROM (SELECT *, user_id IN (SELECT user_id FROM sampled_users) AS drawn FROM bought)
JOIN unique_products USING (product_id)
GROUP BY department_id
