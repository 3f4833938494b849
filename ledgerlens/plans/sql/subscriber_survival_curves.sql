WITH once AS (SELECT DISTINCT * FROM subscribers),
s AS (SELECT contract, tenure_months, count(*) AS n, count(*) FILTER (churn = 'Yes') AS churned FROM once GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY contract ORDER BY tenure_months DESC) AS BIGINT) AS at_risk FROM s),
k AS (SELECT a.contract, a.tenure_months, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival,
             sum(b.churned / (b.at_risk * nullif(b.at_risk - b.churned, 0)::DOUBLE)) AS spread
      FROM r a JOIN r b ON a.contract = b.contract AND b.tenure_months <= a.tenure_months GROUP BY ALL)
SELECT contract, tenure_months, at_risk, churned, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error
FROM k
