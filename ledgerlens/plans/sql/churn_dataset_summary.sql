-- Rows, columns (with the label), missing cells, duplicate ids and churn rate.
WITH s AS (SELECT *, CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag FROM subscribers)
SELECT CAST(COUNT(*) AS BIGINT) AS rows, 15 AS columns,
       CAST(COUNT(*) * 15 - (COUNT(customer_id) + COUNT(senior_citizen) + COUNT(partner) + COUNT(dependents)
         + COUNT(tenure_months) + COUNT(contract) + COUNT(internet_service) + COUNT(online_security)
         + COUNT(tech_support) + COUNT(payment_method) + COUNT(paperless_billing) + COUNT(monthly_charges)
         + COUNT(total_charges) + COUNT(churn) + COUNT(churn_flag)) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) - COUNT(DISTINCT customer_id) AS BIGINT) AS duplicate_ids,
       AVG(churn_flag) AS churn_rate
FROM s
