WITH mix AS (
    SELECT is_weekend, time_of_day_bucket, department_id, count(*) AS purchases
    FROM basket_items JOIN (SELECT DISTINCT * FROM staged_orders) USING (order_id)
    JOIN time_slots USING (order_dow, order_hour_of_day) JOIN unique_products USING (product_id)
    GROUP BY ALL
)
SELECT *, purchases / sum(purchases) OVER (PARTITION BY is_weekend, time_of_day_bucket) AS share,
       share / (sum(purchases) OVER (PARTITION BY department_id) / sum(purchases) OVER ()) AS lift
FROM mix
