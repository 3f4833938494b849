-- Distinct non-null values of each filter dimension with the ledger's date bounds.
WITH v AS (SELECT DISTINCT 'region' AS dimension, region AS value FROM sales_ledger WHERE region IS NOT NULL
           UNION SELECT DISTINCT 'segment', segment FROM sales_ledger WHERE segment IS NOT NULL
           UNION SELECT DISTINCT 'category', category FROM sales_ledger WHERE category IS NOT NULL)
SELECT dimension, value, (SELECT MIN(order_date) FROM sales_ledger) AS min_date,
       (SELECT MAX(order_date) FROM sales_ledger) AS max_date FROM v
