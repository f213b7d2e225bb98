SELECT order_id, product_id, source_eval_set, user_id, order_number, reordered,
       (order_number > min(order_number) OVER (PARTITION BY user_id, product_id))::BIGINT AS expected
FROM lines JOIN unique_orders USING (order_id)
QUALIFY reordered <> expected
