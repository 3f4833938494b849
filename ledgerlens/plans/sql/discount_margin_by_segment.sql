-- Margin as a ratio of sums, per segment and discount.
SELECT segment, discount, CAST(SUM(sales) AS DECIMAL(38,2)) AS sales, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit,
       CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(sales) AS DOUBLE), 0) AS margin
FROM sales_ledger
GROUP BY segment, discount
