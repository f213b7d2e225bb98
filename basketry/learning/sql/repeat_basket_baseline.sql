WITH last_orders AS (
    SELECT user_id, order_id
    FROM unique_orders JOIN targets USING (user_id) SEMI JOIN raw_order_products_prior USING (order_id)
    WHERE order_number < target_number
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
),
forecasts AS (
    SELECT user_id, list(DISTINCT product_id) AS predicted
    FROM last_orders JOIN raw_order_products_prior USING (order_id) GROUP BY ALL
),
outcomes AS (
    SELECT order_id AS target_order_id, list(DISTINCT product_id) AS actual FROM raw_order_products_train GROUP BY ALL
)
SELECT user_id, target_order_id, coalesce(len(predicted), 0) AS n_predicted, coalesce(len(actual), 0) AS n_actual,
       coalesce(len(list_intersect(predicted, actual)), 0) AS hits,
       coalesce(2 * hits / nullif(n_predicted + n_actual, 0), 1) AS f1
FROM targets LEFT JOIN forecasts USING (user_id) LEFT JOIN outcomes USING (target_order_id)
WHERE eval_set = 'train'
