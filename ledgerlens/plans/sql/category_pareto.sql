-- Revenue share and cumulative share per category, ties share the cumulative value.
WITH c AS (SELECT category, SUM(line_total) AS revenue FROM (SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.line_total, p.product_name, p.category FROM (SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_total FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed') l JOIN product_catalog p ON l.product_id = p.product_id) GROUP BY category)
SELECT category, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(ROUND(CAST(revenue AS DECIMAL(38,6)) * 100 / SUM(revenue) OVER (), 1) AS DOUBLE) AS pct_of_total,
       CAST(ROUND(CAST(SUM(revenue) OVER (ORDER BY revenue DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) * 100
                  / SUM(revenue) OVER (), 1) AS DOUBLE) AS cumulative_pct
FROM c
