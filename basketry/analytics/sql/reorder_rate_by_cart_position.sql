SELECT add_to_cart_order, count(*) AS n_lines, sum(reordered)::BIGINT AS n_reordered,
       n_reordered / n_lines AS reorder_rate,
       sum(sum(reordered)) OVER earlier / sum(count(*)) OVER earlier AS cumulative_rate
FROM lines WHERE reordered IN (0, 1)
GROUP BY add_to_cart_order WINDOW earlier AS (ORDER BY add_to_cart_order)
