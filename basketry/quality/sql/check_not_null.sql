SELECT 'stg_orders' AS model, 'order_hour_of_day' AS column_name, order_id AS id
FROM staged_orders WHERE order_hour_of_day IS NULL
UNION ALL SELECT 'stg_products', 'product_name', product_id FROM raw_products WHERE product_name IS NULL
UNION ALL SELECT 'stg_aisles', 'aisle', aisle_id FROM raw_aisles WHERE aisle IS NULL
UNION ALL SELECT 'stg_departments', 'department', department_id FROM raw_departments WHERE department IS NULL
UNION ALL SELECT 'dim_product', 'product_name', product_id FROM named_products WHERE product_name IS NULL
UNION ALL SELECT 'dim_product', 'aisle', product_id FROM named_products WHERE aisle IS NULL
UNION ALL SELECT 'dim_product', 'department', product_id FROM named_products WHERE department IS NULL
