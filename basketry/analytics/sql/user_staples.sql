WITH habits AS (
    SELECT user_id, product_id, count(*) AS baskets_with,
           max(n_baskets) - min(basket_no) + 1 AS baskets_since_first
    FROM user_baskets JOIN basket_items USING (order_id) GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY baskets_with DESC, baskets_since_first, product_id) AS place,
       product_id, baskets_with, baskets_since_first, baskets_with / baskets_since_first AS loyalty
FROM habits WHERE baskets_with >= 3 AND 2 * baskets_with >= baskets_since_first
QUALIFY place <= 10
