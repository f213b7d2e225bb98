SELECT folder, field['order_id']::BIGINT AS order_id, field['user_id']::BIGINT AS user_id,
       field['eval_set'] AS eval_set, field['order_number']::BIGINT AS order_number,
       field['order_dow']::BIGINT AS order_dow, field['order_hour_of_day'] AS order_hour_of_day,
       field['days_since_prior_order']::DOUBLE AS days_since_prior_order
FROM good_csv_records ANTI JOIN csv_faults USING (file_id)
WHERE file_name = 'orders.csv'
