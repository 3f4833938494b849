-- Sign-ups, buyers, orders and revenue per market and channel; orders without a shopper count where both are NULL.
WITH lines AS (
    SELECT o.order_id, s.customer_id, s.country, s.acquisition_channel, l.quantity * l.unit_price AS line_total
    FROM order_lines l
    JOIN retail_orders o ON o.order_id = l.order_id AND o.status = 'completed'
    LEFT JOIN shoppers s ON s.customer_id = o.customer_id),
rows AS (
    SELECT country, acquisition_channel, customer_id AS signup, NULL AS buyer, NULL AS order_id, 0 AS amount
    FROM shoppers
    UNION ALL
    SELECT country, acquisition_channel, NULL, customer_id, order_id, COALESCE(line_total, 0) FROM lines)
SELECT country, acquisition_channel, COUNT(signup) AS signups, COUNT(DISTINCT buyer) AS buyers,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM rows
GROUP BY ALL
