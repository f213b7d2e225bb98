SELECT product_a, product_b, baskets, baskets / everything.n AS support,
       baskets / a.n AS confidence_a_to_b, baskets / b.n AS confidence_b_to_a,
       baskets * everything.n / (a.n * b.n) AS lift
FROM product_pairs
JOIN product_baskets a ON a.product_id = product_a
JOIN product_baskets b ON b.product_id = product_b
JOIN basket_count everything ON baskets >= 5 AND 10000 * baskets >= everything.n
