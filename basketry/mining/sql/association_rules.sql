WITH RECURSIVE holders(product_ids, order_id) AS (
    SELECT [product_id], order_id FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT greatest(10, n / 500) FROM basket_count)
    UNION ALL
    SELECT list_append(product_ids, product_id), order_id
    FROM holders JOIN basket_items USING (order_id) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT greatest(10, n / 500) FROM basket_count)
),
itemsets AS (SELECT product_ids, count(*) AS baskets FROM holders GROUP BY ALL),
splits AS (
    SELECT [p FOR p IN product_ids IF p <> consequent] AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(product_ids) AS consequent FROM itemsets)
)
SELECT antecedent, consequent, splits.baskets, splits.baskets / itemsets.baskets AS confidence,
       confidence * (SELECT n FROM basket_count) / product_baskets.n AS lift
FROM splits JOIN itemsets ON product_ids = antecedent JOIN product_baskets ON product_id = consequent
WHERE 2 * splits.baskets >= itemsets.baskets
