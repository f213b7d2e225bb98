WITH nulls AS (
    SELECT 'dim_date' AS model, count(*) - count(COLUMNS(* EXCLUDE (is_weekend))) FROM time_slots
    UNION ALL BY NAME
    SELECT 'dim_product' AS model, count(*) - count(COLUMNS(* EXCLUDE (aisle_id, department_id)))
    FROM named_products
    UNION ALL BY NAME
    SELECT 'dim_user' AS model, count(*) - count(COLUMNS(['user_id', 'total_orders', 'customer_segment']))
    FROM users
    UNION ALL BY NAME
    SELECT 'fact_orders' AS model,
           count(*) - count(COLUMNS(['order_product_key', 'order_id', 'product_id', 'user_id']))
    FROM fact
    UNION ALL BY NAME
    SELECT 'fct_user_product_features' AS model,
           count(*) - count(COLUMNS(['user_product_key', 'user_id', 'product_id', 'times_purchased', 'reorder_rate']))
    FROM features
),
results AS (
    SELECT model, 'not_null' AS check_name, column_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL SELECT 'dim_date', 'unique', 'date_key', count(*)
    FROM (SELECT 1 FROM time_slots GROUP BY date_key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_product', 'unique', 'product_id', count(*)
    FROM (SELECT 1 FROM named_products GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_user', 'unique', 'user_id', count(*)
    FROM (SELECT 1 FROM users GROUP BY user_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_orders', 'unique', 'order_product_key', count(*)
    FROM (SELECT 1 FROM fact GROUP BY order_product_key HAVING count(*) > 1)
    UNION ALL SELECT 'fct_user_product_features', 'unique', 'user_product_key', count(*)
    FROM (SELECT 1 FROM features GROUP BY user_product_key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'accepted_values', 'day_name', count(DISTINCT day_name)
    FROM time_slots
    WHERE day_name NOT IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
    UNION ALL SELECT 'dim_date', 'accepted_values', 'time_of_day_bucket', count(DISTINCT time_of_day_bucket)
    FROM time_slots WHERE time_of_day_bucket NOT IN ('morning', 'afternoon', 'evening', 'night')
    UNION ALL SELECT 'dim_user', 'accepted_values', 'customer_segment', count(DISTINCT customer_segment)
    FROM users WHERE customer_segment NOT IN ('one_time', 'occasional', 'regular', 'frequent')
    UNION ALL SELECT 'fact_orders', 'accepted_values', 'reordered', count(DISTINCT reordered)
    FROM fact WHERE reordered NOT IN (0, 1)
    UNION ALL SELECT 'fact_orders', 'relationships', 'order_id', count(*)
    FROM fact ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'fact_orders', 'relationships', 'product_id', count(*)
    FROM fact ANTI JOIN named_products USING (product_id)
    UNION ALL SELECT 'fact_orders', 'relationships', 'user_id', count(*)
    FROM fact ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'fact_orders', 'relationships', 'date_key', count(date_key)
    FROM fact ANTI JOIN time_slots USING (date_key)
    UNION ALL SELECT 'fct_user_product_features', 'relationships', 'user_id', count(*)
    FROM features ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'fct_user_product_features', 'relationships', 'product_id', count(*)
    FROM features ANTI JOIN named_products USING (product_id)
    UNION ALL SELECT 'fct_user_product_features', 'accepted_range', 'reorder_rate', count(*)
    FROM features WHERE reorder_rate NOT BETWEEN 0 AND 1
)
SELECT *, failures = 0 AS passed FROM results
