SELECT 'stg_orders' AS model, 'view' AS kind, count(*) AS row_count FROM staged_orders
UNION ALL SELECT 'stg_order_products', 'view', count(*) FROM lines
UNION ALL SELECT 'stg_products', 'view', count(*) FROM raw_products
UNION ALL SELECT 'stg_aisles', 'view', count(*) FROM raw_aisles
UNION ALL SELECT 'stg_departments', 'view', count(*) FROM raw_departments
UNION ALL SELECT 'dim_date', 'table', count(*) FROM time_slots
UNION ALL SELECT 'dim_product', 'table', count(*) FROM named_products
UNION ALL SELECT 'dim_user', 'table', count(*) FROM users
UNION ALL SELECT 'fact_orders', 'incremental', count(*) FROM fact
UNION ALL SELECT 'fct_user_product_features', 'table', count(*) FROM features
