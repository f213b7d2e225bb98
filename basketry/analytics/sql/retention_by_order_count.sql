WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS seq FROM unique_orders
),
timed AS (
    SELECT seq, sum(days_since_prior_order) FILTER (seq > 1) OVER (PARTITION BY user_id ORDER BY seq) AS elapsed
    FROM numbered
)
SELECT seq, count(*) AS n_users, n_users / (SELECT count(*) FROM users) AS reach_share,
       lead(n_users, 1, 0) OVER (ORDER BY seq) / n_users AS continue_share,
       avg(coalesce(elapsed, 0)) AS avg_elapsed_days
FROM timed GROUP BY seq
