-- Churn rate per right-closed tenure bucket.
WITH s AS (SELECT churn_flag, CASE WHEN tenure_months > 0 AND tenure_months <= 6 THEN 1 WHEN tenure_months > 6 AND tenure_months <= 12 THEN 2
           WHEN tenure_months > 12 AND tenure_months <= 24 THEN 3 WHEN tenure_months > 24 AND tenure_months <= 48 THEN 4
           WHEN tenure_months > 48 AND tenure_months <= 72 THEN 5 END AS bucket_order FROM (SELECT *, CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag FROM subscribers))
SELECT CASE bucket_order WHEN 1 THEN '0-6' WHEN 2 THEN '7-12' WHEN 3 THEN '13-24' WHEN 4 THEN '25-48' ELSE '49-72' END AS bucket,
       CAST(bucket_order AS INTEGER) AS bucket_order, CAST(COUNT(*) AS BIGINT) AS customers, AVG(churn_flag) AS churn_rate
FROM s WHERE bucket_order IS NOT NULL GROUP BY bucket_order
