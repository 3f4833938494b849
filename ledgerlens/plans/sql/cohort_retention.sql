-- Active customers and retention per cohort for month offsets 0 to 6.
WITH a AS (SELECT o.customer_id, strftime(f.first_date, '%Y-%m') AS cohort_month,
                  12 * (year(o.order_date) - year(f.first_date)) + month(o.order_date) - month(f.first_date) AS month_offset
           FROM (SELECT * FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL) o JOIN (SELECT customer_id, MIN(order_date) AS first_date FROM (SELECT * FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL) GROUP BY customer_id) f ON o.customer_id = f.customer_id),
s AS (SELECT strftime(first_date, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_size FROM (SELECT customer_id, MIN(order_date) AS first_date FROM (SELECT * FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL) GROUP BY customer_id) GROUP BY 1)
SELECT a.cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(a.month_offset AS INTEGER) AS month_offset,
       CAST(COUNT(DISTINCT a.customer_id) AS BIGINT) AS active_customers,
       ROUND(COUNT(DISTINCT a.customer_id) * 100.0 / s.cohort_size, 1) AS retention_pct
FROM a JOIN s ON a.cohort_month = s.cohort_month
WHERE a.month_offset BETWEEN 0 AND 6
GROUP BY a.cohort_month, s.cohort_size, a.month_offset
