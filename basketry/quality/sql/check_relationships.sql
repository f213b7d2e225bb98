SELECT 'stg_order_products' AS model, 'order_id' AS column_name, order_id AS child_id, order_id AS missing_id
FROM lines ANTI JOIN raw_orders USING (order_id)
UNION ALL SELECT 'stg_order_products', 'product_id', order_id, product_id
FROM lines ANTI JOIN raw_products USING (product_id)
UNION ALL SELECT 'stg_products', 'aisle_id', product_id, aisle_id
FROM raw_products ANTI JOIN raw_aisles USING (aisle_id)
UNION ALL SELECT 'stg_products', 'department_id', product_id, department_id
FROM raw_products ANTI JOIN raw_departments USING (department_id)
UNION ALL SELECT 'fact_orders', 'product_id', order_id, product_id
FROM fact ANTI JOIN raw_products USING (product_id)
