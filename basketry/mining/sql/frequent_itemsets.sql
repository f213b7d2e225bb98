WITH RECURSIVE holders(product_ids, order_id) AS (
    SELECT [product_id], order_id FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT greatest(10, n / 500) FROM basket_count)
    UNION ALL
    SELECT list_append(product_ids, product_id), order_id
    FROM holders JOIN basket_items USING (order_id) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT greatest(10, n / 500) FROM basket_count)
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS baskets,
       baskets / (SELECT n FROM basket_count) AS support
FROM holders GROUP BY product_ids
