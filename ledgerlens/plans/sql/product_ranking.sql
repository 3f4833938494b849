-- Units, revenue and RANK by revenue (ties share, gaps left, NULL last) per sold product.
SELECT *, CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT product_id, product_name, category, CAST(SUM(quantity) AS BIGINT) AS units_sold, CAST(ROUND(SUM(line_total), 2) AS DECIMAL(38,2)) AS revenue FROM (SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.line_total, p.product_name, p.category FROM (SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_total FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed') l JOIN product_catalog p ON l.product_id = p.product_id) GROUP BY product_id, product_name, category)
