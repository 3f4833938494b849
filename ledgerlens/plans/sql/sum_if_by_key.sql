-- Case-insensitive conditional sums: sales per category and profit per region.
WITH c AS (SELECT category AS k, SUM(sales) AS s FROM sales_ledger WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT region AS k, SUM(profit) AS s FROM sales_ledger WHERE region IS NOT NULL GROUP BY 1)
SELECT 'category' AS dimension, k AS key_value, CAST(SUM(s) OVER (PARTITION BY lower(upper(k))) AS DECIMAL(38,2)) AS total FROM c
UNION ALL
SELECT 'region', k, CAST(SUM(s) OVER (PARTITION BY lower(upper(k))) AS DECIMAL(38,2)) FROM r
