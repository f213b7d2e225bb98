WITH steps AS (
    SELECT aisle_id AS from_aisle_id,
           lead(aisle_id) OVER (PARTITION BY order_id ORDER BY position, product_id) AS to_aisle_id
    FROM basket_items JOIN unique_products USING (product_id)
)
SELECT from_aisle_id, to_aisle_id, count(*) AS moves,
       moves / sum(moves) OVER (PARTITION BY from_aisle_id) AS probability
FROM steps WHERE to_aisle_id IS NOT NULL GROUP BY from_aisle_id, to_aisle_id
