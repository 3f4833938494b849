-- Month offset of each completed order from the customer's first completed month.
SELECT o.order_id, o.customer_id, strftime(f.first_date, '%Y-%m') AS cohort_month,
       CAST(12 * (year(o.order_date) - year(f.first_date)) + month(o.order_date) - month(f.first_date) AS INTEGER) AS month_offset
FROM (SELECT * FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL) o JOIN (SELECT customer_id, MIN(order_date) AS first_date FROM (SELECT * FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL) GROUP BY customer_id) f ON o.customer_id = f.customer_id
