SELECT user_id, product_id, count(*) FILTER (NOT is_missed) AS loaded_purchases,
       count(*) FILTER (is_missed) AS missed_purchases, min(run_no) FILTER (is_missed) AS stale_since_run
FROM marked_fact GROUP BY ALL HAVING bool_or(is_missed)
