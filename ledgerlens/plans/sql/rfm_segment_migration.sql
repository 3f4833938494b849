-- RFM segments from orders up to the end of 2023 against those from all orders.
-- The latest order date stands in for recency: both sort customers alike.
WITH lines AS (
    SELECT o.customer_id, o.order_id, o.order_date, l.quantity * l.unit_price AS line_total
    FROM order_lines l
    JOIN retail_orders o ON o.order_id = l.order_id AND o.status = 'completed'
    WHERE o.customer_id IS NOT NULL),
staged AS (
    SELECT 'before' AS stage, * FROM lines WHERE order_date <= DATE '2023-12-31'
    UNION ALL
    SELECT 'after', * FROM lines),
metrics AS (
    SELECT stage, customer_id, MAX(order_date) AS last_order, COUNT(DISTINCT order_id) AS frequency,
           SUM(line_total) AS monetary
    FROM staged GROUP BY stage, customer_id),
scores AS (
    SELECT *, NTILE(5) OVER (PARTITION BY stage ORDER BY last_order, customer_id) AS r,
           NTILE(5) OVER (PARTITION BY stage ORDER BY frequency, customer_id) AS f,
           NTILE(5) OVER (PARTITION BY stage ORDER BY monetary NULLS FIRST, customer_id) AS m
    FROM metrics),
segments AS (
    SELECT stage, customer_id, monetary, CASE
        WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
        WHEN r >= 4 AND f >= 3 THEN 'Loyal'
        WHEN r >= 4 THEN 'New / Promising'
        WHEN r <= 2 AND f >= 4 THEN 'At Risk (high value)'
        WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
        ELSE 'Needs Attention' END AS segment
    FROM scores)
SELECT b.segment AS segment_before, a.segment AS segment_after, COUNT(*) AS customers,
       CAST(SUM(b.monetary) AS DECIMAL(38,2)) AS monetary_before,
       CAST(SUM(a.monetary) AS DECIMAL(38,2)) AS monetary_after
FROM segments a
LEFT JOIN segments b ON b.customer_id = a.customer_id AND b.stage = 'before'
WHERE a.stage = 'after'
GROUP BY b.segment, a.segment
