-- Revenue and distinct orders per month that has completed lines.
WITH lines AS (SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_total FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed')
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(ROUND(SUM(line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM lines GROUP BY 1
