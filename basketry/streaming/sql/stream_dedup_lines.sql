SELECT DISTINCT * EXCLUDE (delivery_no) FROM delivered_lines
