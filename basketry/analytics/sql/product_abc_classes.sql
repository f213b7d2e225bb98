WITH ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(n) OVER ranking AS through, sum(n) OVER () AS everything
    FROM product_baskets WINDOW ranking AS (ORDER BY n DESC, product_id)
)
SELECT product_id, n AS n_orders, place, through / everything AS cumulative_share,
       CASE WHEN 100 * (through - n) < 80 * everything THEN 'A'
            WHEN 100 * (through - n) < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
