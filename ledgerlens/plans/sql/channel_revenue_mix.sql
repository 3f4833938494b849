-- Completed revenue, orders and share of the month per month and channel.
WITH lines AS (SELECT o.order_id, o.order_date, o.channel, l.quantity * l.unit_price AS line_total
               FROM order_lines l JOIN retail_orders o ON l.order_id = o.order_id WHERE o.status = 'completed'),
g AS (SELECT strftime(order_date, '%Y-%m') AS month, channel, SUM(line_total) AS revenue,
             COUNT(DISTINCT order_id) AS orders FROM lines GROUP BY 1, 2)
SELECT month, channel, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(ROUND(CAST(revenue AS DECIMAL(38,6)) * 100 / SUM(revenue) OVER (PARTITION BY month), 1) AS DOUBLE) AS share_pct
FROM g
