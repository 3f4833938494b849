-- Dashboard KPI row over the filtered slice; no row when the slice is empty.
SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(sales) AS DECIMAL(38,2)) AS total_sales, CAST(SUM(profit) AS DECIMAL(38,2)) AS total_profit, CASE WHEN SUM(sales) = 0 THEN 0.0 ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(sales) AS DOUBLE) END AS margin, CAST(SUM(sales) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_order_value FROM (SELECT * FROM sales_ledger WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND region IN ('Northeast', 'Pacific') AND category IN ('Furniture', 'Electronics'))) WHERE lines > 0
