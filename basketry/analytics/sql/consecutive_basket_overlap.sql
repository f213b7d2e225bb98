WITH filled AS (
    SELECT order_id, user_id, basket_no, list(product_id) AS items
    FROM user_baskets JOIN basket_items USING (order_id) GROUP BY ALL
)
SELECT this.order_id, this.user_id, earlier.order_id AS previous_order_id,
       len(list_intersect(this.items, earlier.items)) AS n_kept,
       len(this.items) - n_kept AS n_added, len(earlier.items) - n_kept AS n_dropped,
       n_kept / (n_kept + n_added + n_dropped) AS jaccard
FROM filled this JOIN filled earlier ON this.user_id = earlier.user_id AND this.basket_no = earlier.basket_no + 1
