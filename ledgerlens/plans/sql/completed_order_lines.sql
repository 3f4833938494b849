-- Every line row of a completed order with its line total (line price, not catalogue price).
SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_total FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed'
