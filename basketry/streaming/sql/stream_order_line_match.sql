SELECT l.order_id, product_id, add_to_cart_order, reordered, l.sent_at AS line_sent_at,
       user_id, order_number, o.sent_at AS order_sent_at
FROM delivered_lines l LEFT JOIN delivered_orders o
    ON l.order_id = o.order_id AND abs(epoch_us(l.sent_at) - epoch_us(o.sent_at)) <= 3600000000
