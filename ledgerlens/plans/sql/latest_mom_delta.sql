-- Sales change from the second-last to the last month present, in percent.
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(sales) AS sales FROM sales_ledger GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY month DESC) AS rn FROM m)
SELECT MAX(CASE WHEN rn = 1 THEN month END) AS last_month, MAX(CASE WHEN rn = 2 THEN month END) AS previous_month,
       CASE WHEN MAX(CASE WHEN rn = 2 THEN sales END) <> 0
            THEN (CAST(MAX(CASE WHEN rn = 1 THEN sales END) AS DOUBLE) / CAST(MAX(CASE WHEN rn = 2 THEN sales END) AS DOUBLE) - 1) * 100 END AS mom_delta_pct
FROM r
