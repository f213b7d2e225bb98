WITH after_run AS (
    SELECT 1 AS run_no, 'initial' AS mode, count(*) AS table_rows, max(order_id) AS highest FROM fact
    UNION ALL
    SELECT 2, 'incremental', count(*), max(order_id) FROM arrived_fact
    WHERE run_no = 0 OR order_id > (SELECT mark FROM first_mark)
    UNION ALL SELECT 3, 'full_refresh', count(*), max(order_id) FROM arrived_fact
    UNION ALL SELECT 4, 'incremental', count(*), max(order_id) FROM arrived_fact
)
SELECT run_no::BIGINT AS run_no, mode,
       table_rows - CASE WHEN mode = 'incremental' THEN lag(table_rows) OVER (ORDER BY run_no) ELSE 0 END
           AS rows_written,
       table_rows, coalesce(highest, 0) AS high_water_mark
FROM after_run
