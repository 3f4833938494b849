-- Per cohort month: customers and the share with a second completed order within 30, 60 and 90 days.
WITH o AS (SELECT customer_id, order_date, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k
           FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(order_date) AS first, MIN(CASE WHEN k = 2 THEN order_date END) AS second FROM o GROUP BY customer_id)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(COUNT(*) AS BIGINT) AS customers,
       ROUND(AVG(CASE WHEN datediff('day', first, second) <= 30 THEN 1.0 ELSE 0.0 END) * 100, 1) AS within_30_pct,
       ROUND(AVG(CASE WHEN datediff('day', first, second) <= 60 THEN 1.0 ELSE 0.0 END) * 100, 1) AS within_60_pct,
       ROUND(AVG(CASE WHEN datediff('day', first, second) <= 90 THEN 1.0 ELSE 0.0 END) * 100, 1) AS within_90_pct
FROM c GROUP BY 1
