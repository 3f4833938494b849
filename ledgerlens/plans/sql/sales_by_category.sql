-- Sales per exact non-null category.
SELECT category, CAST(SUM(sales) AS DECIMAL(38,2)) AS sales FROM sales_ledger WHERE category IS NOT NULL GROUP BY 1
