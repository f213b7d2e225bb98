WITH dated AS (
    SELECT order_id,
           sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day
    FROM unique_orders
),
intervals AS (
    SELECT product_id, user_id,
           day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS days
    FROM bought JOIN dated USING (order_id)
)
SELECT product_id, count(*) AS n_intervals, count(DISTINCT user_id) AS n_users,
       avg(days) AS mean_days, median(days) AS median_days
FROM intervals WHERE days IS NOT NULL GROUP BY ALL
