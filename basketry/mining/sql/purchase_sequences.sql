WITH shoppers AS (SELECT count(DISTINCT user_id) AS n, greatest(10, n / 20) AS needed FROM bought),
events AS (
    SELECT DISTINCT user_id, product_id, order_number FROM bought
    WHERE product_id IN (
        SELECT product_id FROM bought GROUP BY ALL HAVING count(DISTINCT user_id) >= (SELECT needed FROM shoppers))
),
one_step AS (SELECT user_id, [product_id] AS steps, min(order_number) AS reached FROM events GROUP BY ALL),
two_steps AS (
    SELECT user_id, list_append(steps, product_id) AS product_ids, min(order_number) AS reached_again
    FROM one_step JOIN events USING (user_id) WHERE order_number > reached GROUP BY user_id, product_ids
    QUALIFY count(*) OVER (PARTITION BY product_ids) >= (SELECT needed FROM shoppers)
),
followed AS (
    SELECT user_id, product_ids FROM two_steps
    UNION
    SELECT user_id, list_append(product_ids, product_id)
    FROM two_steps JOIN events USING (user_id) WHERE order_number > reached_again
)
SELECT product_ids, count(*) AS n_users, n_users / (SELECT n FROM shoppers) AS support
FROM followed GROUP BY product_ids HAVING count(*) >= (SELECT needed FROM shoppers)
