SELECT * FROM (SELECT * FROM lines UNION ALL BY NAME SELECT * EXCLUDE (delivery_no) FROM delivered_lines)
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY sent_at DESC NULLS LAST, add_to_cart_order DESC, reordered DESC, source_eval_set DESC) = 1
