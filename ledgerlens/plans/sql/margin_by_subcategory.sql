-- Sales, profit and ratio-of-sums margin per sub-category.
SELECT sub_category, CAST(SUM(sales) AS DECIMAL(38,2)) AS sales, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit,
       CASE WHEN SUM(sales) <> 0 THEN CAST(SUM(profit) AS DOUBLE) / CAST(SUM(sales) AS DOUBLE) END AS margin
FROM sales_ledger WHERE sub_category IS NOT NULL GROUP BY 1
