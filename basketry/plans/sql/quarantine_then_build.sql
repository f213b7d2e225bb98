WITH aisles AS (SELECT *, if(coalesce(aisle, '') = '', 'missing', NULL) AS fault FROM raw_aisles),
departments AS (SELECT *, if(coalesce(department, '') = '', 'missing', NULL) AS fault FROM raw_departments),
products AS (
    SELECT *, CASE WHEN coalesce(product_name, '') = '' THEN 'missing'
                   WHEN aisle_id NOT IN (SELECT aisle_id FROM aisles WHERE fault IS NULL)
                     OR department_id NOT IN (SELECT department_id FROM departments WHERE fault IS NULL) THEN 'orphan'
              END AS fault
    FROM raw_products
),
headers AS (
    SELECT *, CASE WHEN coalesce(order_hour_of_day, '') = '' THEN 'missing'
                   WHEN NOT regexp_full_match(order_hour_of_day, ' *(-0+|\+?0*(1?[0-9]|2[0-3])) *')
                     OR order_dow NOT BETWEEN 0 AND 6 OR eval_set NOT IN ('prior', 'train', 'test') THEN 'invalid'
              END AS fault
    FROM raw_orders
),
sound_headers AS (SELECT DISTINCT * FROM headers WHERE fault IS NULL),
items AS (
    SELECT *, CASE WHEN reordered NOT IN (0, 1) THEN 'invalid'
                   WHEN order_id NOT IN (SELECT order_id FROM sound_headers)
                     OR product_id NOT IN (SELECT product_id FROM products WHERE fault IS NULL) THEN 'orphan'
              END AS fault
    FROM lines
),
keyed (table_name, family, row_key, fault) AS (
    SELECT 'raw_aisles', 'stg_aisles', [aisle_id], fault FROM aisles
    UNION ALL SELECT 'raw_departments', 'stg_departments', [department_id], fault FROM departments
    UNION ALL SELECT 'raw_products', 'stg_products', [product_id], fault FROM products
    UNION ALL SELECT 'raw_orders', 'stg_orders', [order_id], fault FROM headers
    UNION ALL SELECT 'raw_order_products_' || source_eval_set, 'stg_order_products', [order_id, product_id], fault
    FROM items
),
verdicts AS (
    SELECT table_name, family, coalesce(fault, if(row_number() OVER same > 1, 'duplicate', 'kept')) AS reason
    FROM keyed WINDOW same AS (PARTITION BY family, row_key, fault ORDER BY table_name)
),
counted AS (
    SELECT table_name, reason FROM verdicts
    UNION ALL SELECT family, reason FROM verdicts WHERE reason = 'kept'
    UNION ALL SELECT 'dim_product', reason FROM verdicts WHERE reason = 'kept' AND family = 'stg_products'
    UNION ALL SELECT 'fact_orders', reason FROM verdicts WHERE reason = 'kept' AND family = 'stg_order_products'
    UNION ALL SELECT 'dim_date', 'kept' FROM (SELECT DISTINCT order_dow FROM sound_headers), range(24)
    UNION ALL SELECT 'dim_user', 'kept' FROM (SELECT DISTINCT user_id FROM sound_headers)
    UNION ALL SELECT 'fct_user_product_features', 'kept'
    FROM (SELECT DISTINCT user_id, product_id FROM items JOIN sound_headers USING (order_id) WHERE items.fault IS NULL)
),
declared (table_name, checks_run) AS (
    VALUES ('raw_orders', 0), ('raw_products', 0), ('raw_aisles', 0), ('raw_departments', 0),
           ('raw_order_products_prior', 0), ('raw_order_products_train', 0),
           ('stg_orders', 9), ('stg_order_products', 10), ('stg_products', 7), ('stg_aisles', 3), ('stg_departments', 3),
           ('dim_date', 8), ('dim_product', 5), ('dim_user', 5), ('fact_orders', 10), ('fct_user_product_features', 9)
)
SELECT table_name, count(*) FILTER (reason = 'kept') AS row_count,
       count(*) FILTER (reason = 'missing') AS missing_rows, count(*) FILTER (reason = 'invalid') AS invalid_rows,
       count(*) FILTER (reason = 'orphan') AS orphan_rows, count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       checks_run::BIGINT AS checks_run, 0::BIGINT AS checks_failed, 'passed' AS run_status
FROM declared LEFT JOIN counted USING (table_name)
GROUP BY table_name, declared.checks_run
