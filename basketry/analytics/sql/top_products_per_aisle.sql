SELECT aisle_id, row_number() OVER (PARTITION BY aisle_id ORDER BY n DESC, product_id) AS place,
       aisle, product_id, product_name, n AS n_orders, n / sum(n) OVER (PARTITION BY aisle_id) AS aisle_share
FROM product_baskets JOIN unique_products USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM raw_aisles) USING (aisle_id)
QUALIFY place <= 5
