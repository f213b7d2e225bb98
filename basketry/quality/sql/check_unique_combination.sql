SELECT order_id, product_id, source_eval_set, count(*) AS n_records FROM lines GROUP BY ALL HAVING count(*) > 1
