SELECT run_no, order_id, mark, count(*) AS missed_rows, first_run < run_no AS seen_before
FROM marked_fact JOIN (SELECT order_id, min(run_no) AS first_run FROM arrived_fact GROUP BY ALL) USING (order_id)
WHERE is_missed
GROUP BY ALL
