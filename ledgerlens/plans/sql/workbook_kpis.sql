-- Workbook KPI cards; orders counted per order row.
SELECT CAST(SUM(sales) AS DECIMAL(38,2)) AS total_sales, CAST(SUM(profit) AS DECIMAL(38,2)) AS total_profit,
       CASE WHEN SUM(sales) <> 0 THEN CAST(SUM(profit) AS DOUBLE) / CAST(SUM(sales) AS DOUBLE) END AS margin,
       CAST(COUNT(order_id) AS BIGINT) AS total_orders,
       CASE WHEN COUNT(order_id) <> 0 THEN CAST(SUM(sales) AS DOUBLE) / COUNT(order_id) END AS avg_order_value
FROM sales_ledger
