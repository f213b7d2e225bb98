WITH per_buyer AS (
    SELECT product_id, user_id, count(*) AS n, count(*) FILTER (is_reorder) AS reorders FROM bought GROUP BY ALL
)
SELECT product_id, product_name, coalesce(sum(n), 0)::BIGINT AS purchases, count(user_id) AS buyers,
       count(*) FILTER (n > 1) AS repeat_buyers, sum(reorders) / sum(n) AS reorder_share,
       repeat_buyers / nullif(buyers, 0) AS repeat_buyer_share,
       rank() OVER (ORDER BY repeat_buyers DESC) AS repeat_rank
FROM unique_products LEFT JOIN per_buyer USING (product_id)
GROUP BY product_id, product_name
