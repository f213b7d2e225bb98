SELECT folder, field['product_id']::BIGINT AS product_id, field['product_name'] AS product_name,
       field['aisle_id']::BIGINT AS aisle_id, field['department_id']::BIGINT AS department_id
FROM good_csv_records ANTI JOIN csv_faults USING (file_id)
WHERE file_name = 'products.csv'
