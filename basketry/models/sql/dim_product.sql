SELECT * FROM named_products
