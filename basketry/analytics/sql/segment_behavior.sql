WITH sizes AS (
    SELECT order_id, count(*) AS size, count(*) FILTER (is_reorder) AS reorders FROM basket_items GROUP BY ALL
)
SELECT customer_segment, count(DISTINCT user_id) AS n_users, count(*) AS n_orders,
       coalesce(sum(size), 0)::BIGINT AS purchases, avg(size) AS avg_basket_size,
       sum(reorders) / sum(size) AS reorder_share, median(days_since_prior_order) AS median_gap
FROM unique_orders JOIN users USING (user_id) LEFT JOIN sizes USING (order_id)
GROUP BY ALL
