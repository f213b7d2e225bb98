WITH kept_orders AS (SELECT * FROM raw_orders SEMI JOIN sampled_users USING (user_id)),
kept_lines AS (SELECT * FROM lines SEMI JOIN kept_orders USING (order_id)),
kept_products AS (SELECT * FROM raw_products SEMI JOIN kept_lines USING (product_id)),
kept AS (
    SELECT 'raw_orders' AS table_name, order_id AS id FROM kept_orders
    UNION ALL SELECT 'raw_order_products_' || source_eval_set, order_id FROM kept_lines
    UNION ALL SELECT 'raw_products', product_id FROM kept_products
    UNION ALL SELECT 'raw_aisles', aisle_id FROM raw_aisles SEMI JOIN kept_products USING (aisle_id)
    UNION ALL
    SELECT 'raw_departments', department_id FROM raw_departments SEMI JOIN kept_products USING (department_id)
)
SELECT table_name, id, count(*) AS row_count FROM kept GROUP BY ALL
