SELECT 'raw_orders' AS table_name, order_id AS id, nullif(order_hour_of_day, '') AS text_value,
       days_since_prior_order AS gap
FROM raw_orders
UNION ALL SELECT 'raw_products', product_id, nullif(product_name, ''), NULL FROM raw_products
UNION ALL SELECT 'raw_aisles', aisle_id, nullif(aisle, ''), NULL FROM raw_aisles
UNION ALL SELECT 'raw_departments', department_id, nullif(department, ''), NULL FROM raw_departments
UNION ALL SELECT 'raw_order_products_' || source_eval_set, order_id, NULL, NULL FROM lines
