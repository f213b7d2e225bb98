WITH declared AS (
    SELECT table_name, column_name, replace(lower(data_type), 'varchar', 'string') AS data_type
    FROM information_schema.columns WHERE starts_with(table_name, 'raw_')
),
all_rows AS (
    SELECT 'raw_orders' AS table_name, COLUMNS(*)::VARCHAR FROM raw_orders
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, COLUMNS(*)::VARCHAR FROM raw_products
    UNION ALL BY NAME SELECT 'raw_aisles' AS table_name, COLUMNS(*)::VARCHAR FROM raw_aisles
    UNION ALL BY NAME SELECT 'raw_departments' AS table_name, COLUMNS(*)::VARCHAR FROM raw_departments
    UNION ALL BY NAME SELECT 'raw_order_products_' || source_eval_set AS table_name, COLUMNS(*)::VARCHAR FROM lines
),
sizes AS (SELECT table_name, count(*) AS n FROM all_rows GROUP BY ALL),
cells AS (
    SELECT *, CASE WHEN data_type = 'string' THEN length(text) ELSE TRY_CAST(text AS DOUBLE) END AS size
    FROM declared LEFT JOIN (UNPIVOT all_rows ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text)
        USING (table_name, column_name)
)
SELECT table_name, column_name, data_type, coalesce(n, 0) AS row_count, row_count - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, min(size) AS min_value, max(size) AS max_value
FROM cells LEFT JOIN sizes USING (table_name) GROUP BY table_name, column_name, data_type, n
