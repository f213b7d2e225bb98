WITH known_files(step, file_name, id_column) AS (
    VALUES (1, 'orders.csv', 'order_id'), (2, 'products.csv', 'product_id'),
           (3, 'aisles.csv', 'aisle_id'), (4, 'departments.csv', 'department_id'),
           (5, 'order_products__prior.csv', 'order_id'), (6, 'order_products__train.csv', 'order_id')
),
contents AS (
    SELECT file_id, count(*) AS n, max(TRY_CAST(field[id_column] AS BIGINT)) AS max_id
    FROM good_csv_records JOIN known_files USING (file_name) GROUP BY ALL
),
steps AS (
    SELECT folder, file_name, step, file_id, coalesce(n, 0) AS n, max_id,
           coalesce(file_id IN (SELECT file_id FROM csv_faults), false) AS is_bad
    FROM (SELECT DISTINCT folder, step, known_files.file_name FROM source_files, known_files)
    LEFT JOIN source_files USING (folder, file_name) LEFT JOIN contents USING (file_id)
),
outcomes AS (
    SELECT *, CASE WHEN step > min(step) FILTER (is_bad) OVER (PARTITION BY folder) THEN 'not_reached'
                   WHEN file_id IS NULL THEN 'skipped' WHEN is_bad THEN 'failed' ELSE 'loaded' END AS status
    FROM steps
),
states AS (
    SELECT *, last_value(CASE WHEN status = 'loaded' THEN [n, max_id] END IGNORE NULLS)
                  OVER (PARTITION BY file_name ORDER BY folder) AS stored
    FROM outcomes
)
SELECT folder, file_name, status, CASE WHEN status = 'loaded' THEN n ELSE 0 END AS rows_written,
       stored[1] AS table_rows, stored[2] AS max_id
FROM states
