WITH history AS (
    SELECT user_id, product_id, target_order_id, targets.eval_set, count(*) AS times_purchased,
           round(avg(reordered)::DECIMAL(30, 11), 3)::DOUBLE AS reorder_rate,
           min(order_number) AS first_purchased_order_number, max(order_number) AS last_purchased_order_number,
           round(avg(add_to_cart_order)::DECIMAL(30, 11), 2)::DOUBLE AS avg_add_to_cart_position
    FROM raw_order_products_prior JOIN unique_orders USING (order_id) JOIN targets USING (user_id)
    WHERE order_number < target_number GROUP BY ALL
)
SELECT *, CASE WHEN eval_set = 'train' THEN EXISTS (
    SELECT 1 FROM raw_order_products_train t WHERE t.order_id = target_order_id AND t.product_id = history.product_id
)::BIGINT END AS label
FROM history
