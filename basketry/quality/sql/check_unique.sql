WITH keys AS (
    SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id::VARCHAR AS key_value FROM raw_orders
    UNION ALL SELECT 'stg_products', 'product_id', product_id::VARCHAR FROM raw_products
    UNION ALL SELECT 'stg_aisles', 'aisle_id', aisle_id::VARCHAR FROM raw_aisles
    UNION ALL SELECT 'stg_departments', 'department_id', department_id::VARCHAR FROM raw_departments
    UNION ALL SELECT 'dim_product', 'product_id', product_id::VARCHAR FROM named_products
    UNION ALL SELECT 'fact_orders', 'order_product_key', order_product_key FROM fact
)
SELECT model, column_name, key_value, count(*) AS n_records FROM keys GROUP BY ALL HAVING count(*) > 1
