WITH scopes(scope) AS (VALUES ('prior'), ('train'), ('all')),
of_lines AS (
    SELECT scope, count(order_id) AS raw_lines, count(order_id) FILTER (is_orphan) AS orphan_lines
    FROM scopes LEFT JOIN (SELECT *, order_id NOT IN (SELECT order_id FROM raw_orders) AS is_orphan FROM lines)
        ON scope IN (source_eval_set, 'all')
    GROUP BY scope
),
of_fact AS (
    SELECT scope, count(order_id) AS fact_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT order_id) AS n_orders, count(DISTINCT product_id) AS n_products,
           count(DISTINCT user_id || '-' || product_id) AS n_user_products
    FROM scopes LEFT JOIN fact ON scope IN (source_eval_set, 'all') GROUP BY scope
)
SELECT of_lines.*, fact_rows - raw_lines + orphan_lines AS extra_rows, of_fact.* EXCLUDE (scope)
FROM of_lines JOIN of_fact ON of_lines.scope = of_fact.scope
