SELECT record_id, folder, file_name, reason, column_name, body
FROM csv_faults JOIN csv_records USING (record_id)
WHERE file_name IN ('orders.csv', 'products.csv', 'aisles.csv', 'departments.csv',
                    'order_products__prior.csv', 'order_products__train.csv')
