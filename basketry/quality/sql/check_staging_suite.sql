WITH nulls AS (
    SELECT 'stg_orders' AS model,
           count(*) - count(COLUMNS(* EXCLUDE (eval_set, days_since_prior_order))) FROM staged_orders
    UNION ALL BY NAME SELECT 'stg_order_products' AS model, count(*) - count(COLUMNS(*)) FROM lines
    UNION ALL BY NAME SELECT 'stg_products' AS model, count(*) - count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME SELECT 'stg_aisles' AS model, count(*) - count(COLUMNS(*)) FROM raw_aisles
    UNION ALL BY NAME SELECT 'stg_departments' AS model, count(*) - count(COLUMNS(*)) FROM raw_departments
),
results AS (
    SELECT model, 'not_null' AS check_name, column_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL SELECT 'stg_orders', 'unique', 'order_id', count(*)
    FROM (SELECT 1 FROM raw_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_products', 'unique', 'product_id', count(*)
    FROM (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_aisles', 'unique', 'aisle_id', count(*)
    FROM (SELECT 1 FROM raw_aisles GROUP BY aisle_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_departments', 'unique', 'department_id', count(*)
    FROM (SELECT 1 FROM raw_departments GROUP BY department_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_order_products', 'unique_combination', 'order_id,product_id,source_eval_set', count(*)
    FROM (SELECT 1 FROM lines GROUP BY order_id, product_id, source_eval_set HAVING count(*) > 1)
    UNION ALL SELECT 'stg_orders', 'accepted_values', 'eval_set', count(DISTINCT eval_set)
    FROM staged_orders WHERE eval_set NOT IN ('prior', 'train', 'test')
    UNION ALL SELECT 'stg_orders', 'accepted_values', 'order_dow', count(DISTINCT order_dow)
    FROM staged_orders WHERE order_dow NOT BETWEEN 0 AND 6
    UNION ALL SELECT 'stg_orders', 'accepted_values', 'order_hour_of_day', count(DISTINCT order_hour_of_day)
    FROM staged_orders WHERE order_hour_of_day NOT BETWEEN 0 AND 23
    UNION ALL SELECT 'stg_order_products', 'accepted_values', 'reordered', count(DISTINCT reordered)
    FROM lines WHERE reordered NOT IN (0, 1)
    UNION ALL SELECT 'stg_order_products', 'accepted_values', 'source_eval_set', count(DISTINCT source_eval_set)
    FROM lines WHERE source_eval_set NOT IN ('prior', 'train')
    UNION ALL SELECT 'stg_order_products', 'relationships', 'order_id', count(*)
    FROM lines ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'stg_order_products', 'relationships', 'product_id', count(*)
    FROM lines ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'stg_products', 'relationships', 'aisle_id', count(*)
    FROM raw_products ANTI JOIN raw_aisles USING (aisle_id)
    UNION ALL SELECT 'stg_products', 'relationships', 'department_id', count(*)
    FROM raw_products ANTI JOIN raw_departments USING (department_id)
)
SELECT *, failures = 0 AS passed FROM results
