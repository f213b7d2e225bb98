SELECT ['department_aisle', 'department', 'aisle', 'total'][grouping(department_id, aisle_id) + 1] AS level,
       department_id, aisle_id, count(*) AS purchases, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT user_id) AS buyers, count(*) FILTER (is_reorder) / count(*) AS reorder_share
FROM bought JOIN unique_products USING (product_id)
GROUP BY CUBE (department_id, aisle_id) HAVING count(*) > 0
