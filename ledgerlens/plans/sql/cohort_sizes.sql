-- New customers per first-completed-order month.
SELECT strftime(first_date, '%Y-%m') AS cohort_month, CAST(COUNT(*) AS BIGINT) AS cohort_size
FROM (SELECT customer_id, MIN(order_date) AS first_date FROM (SELECT * FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL) GROUP BY customer_id) GROUP BY 1
