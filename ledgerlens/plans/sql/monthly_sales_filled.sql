-- Sales for every month between the first and last ledger date, empty months 0.
WITH b AS (SELECT date_trunc('month', MIN(order_date)) AS lo, date_trunc('month', MAX(order_date)) AS hi FROM sales_ledger),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM b),
s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, SUM(sales) AS sales FROM sales_ledger GROUP BY 1)
SELECT strftime(spine.m, '%Y-%m') AS month, CAST(COALESCE(s.sales, 0) AS DECIMAL(38,2)) AS sales
FROM spine LEFT JOIN s ON spine.m = s.m
