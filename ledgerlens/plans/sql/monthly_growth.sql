-- Month-over-month growth against the previous month present.
WITH lines AS (SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_total FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed'),
m AS (SELECT strftime(order_date, '%Y-%m') AS month,
             CAST(ROUND(SUM(line_total), 2) AS DECIMAL(38,2)) AS revenue,
             CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
      FROM lines GROUP BY 1),
g AS (SELECT *, LAG(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM m)
SELECT month, revenue, orders, prev_month_revenue,
       CASE WHEN prev_month_revenue <> 0
            THEN CAST(ROUND(CAST((revenue - prev_month_revenue) AS DECIMAL(38,6)) * 100 / prev_month_revenue, 1) AS DOUBLE)
       END AS mom_growth_pct
FROM g
