SELECT * FROM features WHERE reorder_rate NOT BETWEEN 0 AND 1
