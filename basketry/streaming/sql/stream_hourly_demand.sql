SELECT to_timestamp(epoch_us(sent_at) // 3600000000 * 3600) AS hour_start, department_id,
       count(*) AS n_lines, count(*) FILTER (reordered = 1) AS n_reordered
FROM delivered_lines JOIN unique_products USING (product_id) GROUP BY ALL
