WITH week AS (SELECT slot // 24 AS order_dow, slot % 24 AS order_hour_of_day FROM range(168) slots(slot)),
sizes AS (SELECT order_id, count(*) AS size FROM basket_items GROUP BY ALL)
SELECT order_dow, order_hour_of_day, count(order_id) AS n_orders, count(DISTINCT user_id) AS n_users,
       count(size) AS baskets, coalesce(sum(size), 0)::BIGINT AS purchases, avg(size) AS avg_basket_size
FROM week LEFT JOIN (SELECT DISTINCT * FROM staged_orders) USING (order_dow, order_hour_of_day)
LEFT JOIN sizes USING (order_id)
GROUP BY ALL
