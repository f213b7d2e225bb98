SELECT folder, field['order_id']::BIGINT AS order_id, field['product_id']::BIGINT AS product_id,
       field['add_to_cart_order']::BIGINT AS add_to_cart_order, field['reordered']::BIGINT AS reordered,
       regexp_extract(file_name, 'prior|train') AS source_eval_set
FROM good_csv_records WHERE file_name IN ('order_products__prior.csv', 'order_products__train.csv')
