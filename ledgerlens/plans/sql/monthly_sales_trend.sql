-- Sales and profit per month that has rows.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(SUM(sales) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(profit) AS DECIMAL(38,2)) AS profit
FROM sales_ledger GROUP BY 1
