WITH counts AS (
    SELECT user_id, runs.run_no, count(DISTINCT order_id) AS total_orders,
           CASE WHEN total_orders > 15 THEN 'frequent' WHEN total_orders > 5 THEN 'regular'
                WHEN total_orders > 1 THEN 'occasional' ELSE 'one_time' END AS customer_segment
    FROM (SELECT DISTINCT run_no FROM arrived_orders) runs JOIN arrived_orders o ON o.run_no <= runs.run_no
    GROUP BY user_id, runs.run_no
)
SELECT user_id, min(run_no) AS valid_from_run,
       lead(min(run_no)) OVER (PARTITION BY user_id ORDER BY min(run_no)) AS valid_to_run,
       customer_segment, min(total_orders) AS total_orders
FROM counts GROUP BY user_id, customer_segment
