WITH assessed AS (
    SELECT delivery_no, reordered NOT IN (0, 1) AS flag,
           product_id NOT IN (SELECT product_id FROM raw_products) AS product,
           NOT EXISTS (SELECT 1 FROM arrived_orders o WHERE o.order_id = l.order_id AND o.run_no <= l.delivery_no)
               AS orphan
    FROM delivered_lines l
)
SELECT delivery_no, count(*) AS n_lines, count(*) FILTER (flag) AS bad_flag,
       count(*) FILTER (product) AS unknown_product, count(*) FILTER (orphan) AS unknown_order,
       count(*) FILTER (flag OR product OR orphan) AS bad_lines, bad_lines = 0 AS passed
FROM assessed GROUP BY delivery_no
