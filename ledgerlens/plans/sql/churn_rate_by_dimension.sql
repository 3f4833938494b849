-- Rows and churn rate per non-null value of contract, internet service and payment method.
WITH s AS (SELECT *, CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag FROM subscribers)
SELECT 'contract' AS dimension, contract AS value, CAST(COUNT(*) AS BIGINT) AS customers, AVG(churn_flag) AS churn_rate FROM s WHERE contract IS NOT NULL GROUP BY contract
UNION ALL SELECT 'internet_service', internet_service, COUNT(*), AVG(churn_flag) FROM s WHERE internet_service IS NOT NULL GROUP BY internet_service
UNION ALL SELECT 'payment_method', payment_method, COUNT(*), AVG(churn_flag) FROM s WHERE payment_method IS NOT NULL GROUP BY payment_method
