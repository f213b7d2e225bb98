WITH numbered AS (
    SELECT *, basket_no - row_number() OVER (PARTITION BY user_id, product_id ORDER BY basket_no) AS streak
    FROM user_baskets JOIN basket_items USING (order_id)
),
streaks AS (
    SELECT user_id, product_id, n_baskets, streak, count(*) AS length, max(basket_no) AS last_basket
    FROM numbered GROUP BY ALL
)
SELECT user_id, product_id, sum(length)::BIGINT AS baskets_with, sum(length) / n_baskets AS basket_share,
       n_baskets - max(last_basket) AS baskets_since_last, max(length) AS longest_streak,
       coalesce(max(length) FILTER (last_basket = n_baskets), 0) AS current_streak
FROM streaks GROUP BY user_id, product_id, n_baskets
