SELECT order_id, user_id, count(product_id) AS n_products, count(*) FILTER (is_reorder) AS n_reordered,
       count(DISTINCT aisle_id) AS n_aisles, count(DISTINCT department_id) AS n_departments,
       n_reordered / nullif(n_products, 0) AS reorder_share,
       first(product_id ORDER BY position, product_id) AS first_product_id
FROM unique_orders LEFT JOIN basket_items USING (order_id) LEFT JOIN unique_products USING (product_id)
GROUP BY order_id, user_id
