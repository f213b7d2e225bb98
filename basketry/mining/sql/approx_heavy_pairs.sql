SELECT product_a, product_b, baskets AS approx_baskets
FROM product_pairs WHERE 200 * baskets >= (SELECT n FROM basket_count)
