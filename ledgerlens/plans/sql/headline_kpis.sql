-- Total completed revenue, distinct completed orders with lines, average order value.
WITH lines AS (SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_total FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed')
SELECT CAST(ROUND(SUM(line_total), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS completed_orders,
       CAST(ROUND(SUM(line_total) / NULLIF(COUNT(DISTINCT order_id), 0), 2) AS DECIMAL(38,2)) AS avg_order_value
FROM lines
