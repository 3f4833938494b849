-- Profit per exact non-null region text.
SELECT region, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit FROM sales_ledger WHERE region IS NOT NULL GROUP BY 1
