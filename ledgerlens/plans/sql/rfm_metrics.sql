-- Recency (from the latest completed order date), frequency and monetary per customer.
SELECT customer_id, CAST(datediff('day', MAX(order_date), (SELECT MAX(order_date) FROM retail_orders WHERE status = 'completed')) AS INTEGER) AS recency_days, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS frequency, CAST(ROUND(SUM(line_total), 2) AS DECIMAL(38,2)) AS monetary FROM (SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_total FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed') WHERE customer_id IS NOT NULL GROUP BY customer_id
