WITH contents AS (
    SELECT order_id, eval_set, TRY_CAST(trim(order_hour_of_day) AS BIGINT) AS hour,
           count(product_id) AS n_lines, list_sort(list(add_to_cart_order)) AS positions,
           list(product_id) FILTER (source_eval_set = 'prior') AS in_prior,
           list(product_id) FILTER (source_eval_set = 'train') AS in_train
    FROM unique_orders LEFT JOIN lines USING (order_id) GROUP BY ALL
),
assessed AS (
    SELECT order_id, n_lines,
           eval_set IN ('prior', 'train') AND n_lines = 0 AS no_lines,
           eval_set = 'test' AND n_lines > 0 AS test_with_lines,
           len(CASE eval_set WHEN 'prior' THEN in_train WHEN 'train' THEN in_prior END) > 0 AS wrong_table,
           list_has_any(in_prior, in_train) AS in_both_tables,
           n_lines > 0 AND positions <> range(1, n_lines + 1) AS bad_positions,
           n_lines > 0 AND coalesce(hour NOT BETWEEN 0 AND 23, true) AS no_time_slot
    FROM contents
)
SELECT order_id, rule, n_lines
FROM (UNPIVOT assessed ON COLUMNS(* EXCLUDE (order_id, n_lines)) INTO NAME rule VALUE broken)
WHERE broken
