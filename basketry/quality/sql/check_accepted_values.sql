WITH offences AS (
    SELECT 'stg_orders' AS model, 'eval_set' AS column_name, eval_set AS bad_value
    FROM staged_orders WHERE eval_set NOT IN ('prior', 'train', 'test')
    UNION ALL SELECT 'stg_orders', 'order_dow', order_dow::VARCHAR
    FROM staged_orders WHERE order_dow NOT BETWEEN 0 AND 6
    UNION ALL SELECT 'stg_orders', 'order_hour_of_day', order_hour_of_day::VARCHAR
    FROM staged_orders WHERE order_hour_of_day NOT BETWEEN 0 AND 23
    UNION ALL SELECT 'stg_order_products', 'reordered', reordered::VARCHAR FROM lines WHERE reordered NOT IN (0, 1)
    UNION ALL SELECT 'fact_orders', 'reordered', reordered::VARCHAR FROM fact WHERE reordered NOT IN (0, 1)
)
SELECT model, column_name, bad_value, count(*) AS n_records FROM offences GROUP BY ALL
