WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM product_pairs
    JOIN product_baskets a ON a.product_id = product_a
    JOIN product_baskets b ON b.product_id = product_b
    WHERE baskets >= 5 AND 10 * baskets >= a.n + b.n - baskets
),
reach(product_id, relative) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT reach.product_id, other FROM reach JOIN links ON links.product_id = reach.relative
)
SELECT product_id, min(reach.relative) AS family_id, count(*) AS family_size, n_links
FROM reach JOIN (SELECT product_id, count(*) AS n_links FROM links GROUP BY ALL) USING (product_id)
GROUP BY ALL
