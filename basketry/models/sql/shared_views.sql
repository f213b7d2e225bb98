-- Views that all SQL definitions may use. Each definition is a query over these and the input tables.
WITH staged_orders AS (
    SELECT * REPLACE (CAST(trim(order_hour_of_day) AS BIGINT) AS order_hour_of_day) FROM raw_orders
),
lines AS (
    SELECT *, 'prior' AS source_eval_set FROM raw_order_products_prior
    UNION ALL
    SELECT *, 'train' FROM raw_order_products_train
),

-- Orders, lines and their pairings, with the run that first sees them.
arrived_orders AS (
    SELECT *, 0::BIGINT AS run_no FROM staged_orders
    UNION ALL
    SELECT * EXCLUDE (sent_at) REPLACE (CAST(trim(order_hour_of_day) AS BIGINT) AS order_hour_of_day)
    FROM delivered_orders
),
arrived_lines AS (
    SELECT *, 0::BIGINT AS run_no FROM lines
    UNION ALL
    SELECT * EXCLUDE (sent_at) FROM delivered_lines
),
arrived_fact AS (
    SELECT md5(order_id || '-' || product_id) AS order_product_key, order_id, product_id, user_id,
           CASE WHEN order_hour_of_day BETWEEN 0 AND 23 THEN md5(order_dow || '-' || order_hour_of_day) END
               AS date_key,
           add_to_cart_order, reordered, source_eval_set,
           order_number, order_dow, order_hour_of_day, days_since_prior_order,
           greatest(l.run_no, o.run_no) AS run_no
    FROM arrived_lines l JOIN arrived_orders o USING (order_id)
),
marks AS (
    SELECT run_no, coalesce(max(max(order_id)) OVER earlier_runs, 0) AS mark FROM arrived_fact GROUP BY run_no
    WINDOW earlier_runs AS (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
marked_fact AS (SELECT *, run_no > 0 AND order_id <= mark AS is_missed FROM arrived_fact JOIN marks USING (run_no)),

-- The marts.
fact AS (SELECT * EXCLUDE (run_no) FROM arrived_fact WHERE run_no = 0),
first_mark AS (SELECT coalesce(max(order_id), 0) AS mark FROM fact),
twice_loaded_fact AS (SELECT * FROM arrived_fact WHERE run_no = 0 OR order_id > (SELECT mark FROM first_mark)),
arrived_time_slots AS (
    SELECT md5(order_dow || '-' || hour) AS date_key, order_dow, hour AS order_hour_of_day,
           CASE WHEN order_dow BETWEEN 0 AND 6 THEN dayname(DATE '2023-01-01' + order_dow::INTEGER) END
               AS day_name,
           order_dow IN (0, 6) AS is_weekend,
           CASE WHEN hour < 5 OR hour > 20 THEN 'night' WHEN hour < 12 THEN 'morning'
                WHEN hour < 17 THEN 'afternoon' ELSE 'evening' END AS time_of_day_bucket
    FROM (SELECT order_dow, unnest(range(24)) AS hour FROM (SELECT DISTINCT order_dow FROM arrived_orders))
),
time_slots AS (SELECT * FROM arrived_time_slots SEMI JOIN raw_orders USING (order_dow)),
named_products AS (
    SELECT product_id, product_name, aisle_id, aisle, department_id, department
    FROM raw_products LEFT JOIN raw_aisles USING (aisle_id) LEFT JOIN raw_departments USING (department_id)
),
users AS (
    SELECT user_id, count(DISTINCT order_id) AS total_orders,
           min(order_number) AS first_order_number, max(order_number) AS most_recent_order_number,
           round(avg(days_since_prior_order)::DECIMAL(30, 11), 1)::DOUBLE AS avg_days_between_orders,
           CASE WHEN total_orders > 15 THEN 'frequent' WHEN total_orders > 5 THEN 'regular'
                WHEN total_orders > 1 THEN 'occasional' ELSE 'one_time' END AS customer_segment
    FROM raw_orders GROUP BY user_id
),

-- The feature mart of the raw tables, of one further incremental load, and of everything that arrived.
scoped_features AS (
    SELECT scope, md5(user_id || '-' || product_id) AS user_product_key, user_id, product_id,
           count(*) AS times_purchased,
           round(avg(reordered)::DECIMAL(30, 11), 3)::DOUBLE AS reorder_rate,
           min(order_number) AS first_purchased_order_number,
           max(order_number) AS last_purchased_order_number,
           round(avg(add_to_cart_order)::DECIMAL(30, 11), 2)::DOUBLE AS avg_add_to_cart_position
    FROM (SELECT *, unnest(['raw', 'one_load', 'all']) AS scope FROM arrived_fact)
    WHERE run_no = 0 OR scope = 'all' OR (scope = 'one_load' AND order_id > (SELECT mark FROM first_mark))
    GROUP BY scope, user_id, product_id
),
features AS (SELECT * EXCLUDE (scope) FROM scoped_features WHERE scope = 'raw'),

-- Views in which repeated rows count once.
unique_orders AS (SELECT DISTINCT * FROM raw_orders),
unique_products AS (SELECT DISTINCT * FROM raw_products),
basket_items AS (
    SELECT order_id, product_id, min(add_to_cart_order) AS position, bool_or(reordered = 1) AS is_reorder
    FROM lines GROUP BY ALL
),
basket_count AS (SELECT count(DISTINCT order_id) AS n FROM lines),
product_baskets AS (SELECT product_id, count(*) AS n FROM basket_items GROUP BY ALL),
product_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
),
bought AS (SELECT * FROM basket_items JOIN unique_orders USING (order_id)),
user_baskets AS (
    SELECT order_id, user_id, count(*) OVER (PARTITION BY user_id) AS n_baskets,
           row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS basket_no
    FROM unique_orders SEMI JOIN lines USING (order_id)
),
targets AS (
    SELECT user_id, order_id AS target_order_id, order_number AS target_number, eval_set
    FROM unique_orders WHERE eval_set IN ('train', 'test')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
),
sampled_users AS (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM raw_orders)
    QUALIFY row_number() OVER (ORDER BY md5('42-' || user_id)) <= least(5000, ceil(count(*) OVER () / 2))
),

-- Archived CSV records, split into fields and assessed against the declared types.
csv_records AS (
    SELECT record_id, file_id, folder, file_name, body, string_split(lower(header_line), ',') AS header,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM source_records JOIN source_files USING (file_id) WHERE body <> ''
),
csv_fields AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL AS is_integer,
           regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM (SELECT record_id, file_id, unnest(header) AS column_name, unnest(fields) AS value,
                 unnest(range(1, len(header) + 1)) AS column_no
          FROM csv_records WHERE len(fields) = len(header))
),
csv_faults AS (
    SELECT record_id, file_id, 'field_count' AS reason, NULL AS column_name
    FROM csv_records WHERE len(fields) <> len(header)
    UNION ALL
    SELECT record_id, file_id,
           CASE WHEN column_name = 'days_since_prior_order' THEN 'bad_number'
                WHEN value = '' THEN 'empty_integer' ELSE 'bad_integer' END, column_name
    FROM csv_fields
    WHERE CASE WHEN column_name = 'days_since_prior_order' THEN value <> '' AND NOT is_number
               WHEN column_name IN ('order_id', 'user_id', 'order_number', 'order_dow', 'product_id', 'aisle_id',
                                    'department_id', 'add_to_cart_order', 'reordered') THEN NOT is_integer END
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY column_no) = 1
),
good_csv_records AS (
    SELECT file_id, folder, file_name,
           map(header, [nullif(f, '') FOR f IN list_resize(fields, len(header))]) AS field
    FROM csv_records ANTI JOIN csv_faults USING (record_id)
)
