WITH sent AS (
    SELECT 'delivered_orders' AS table_name, delivery_no, epoch_us(sent_at) AS micros FROM delivered_orders
    UNION ALL SELECT 'delivered_lines', delivery_no, epoch_us(sent_at) FROM delivered_lines
),
lags AS (
    SELECT *, ((SELECT max(e.micros) FROM sent e WHERE e.delivery_no < s.delivery_no) - micros) / 3.6e9 AS lag_hours
    FROM sent s
)
SELECT table_name, delivery_no, count(*) AS n_rows, count(*) FILTER (lag_hours > 0) AS late_rows,
       count(*) FILTER (lag_hours > 7 * 24) AS too_late_rows, greatest(0, max(lag_hours)) AS max_lag_hours
FROM lags GROUP BY ALL
