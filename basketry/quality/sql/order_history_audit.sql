WITH assessed AS (
    SELECT order_id, user_id, order_number,
           lag(order_id) OVER history IS NULL AND order_number <> 1 AS bad_start,
           order_number = lag(order_number) OVER history AS repeated_number,
           order_number > lag(order_number) OVER history + 1 AS skipped_number,
           order_id < lag(order_id) OVER history AS id_not_rising,
           order_number = 1 AND days_since_prior_order IS NOT NULL AS gap_on_first,
           order_number > 1 AND days_since_prior_order IS NULL AS gap_missing,
           days_since_prior_order < 0 AS gap_negative
    FROM unique_orders WINDOW history AS (PARTITION BY user_id ORDER BY order_number, order_id)
)
SELECT order_id, rule, user_id, order_number
FROM (UNPIVOT assessed ON COLUMNS(* EXCLUDE (order_id, user_id, order_number)) INTO NAME rule VALUE broken)
WHERE broken
