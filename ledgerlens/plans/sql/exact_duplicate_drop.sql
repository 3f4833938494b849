-- Distinct rows after missing-token normalisation (NULL equal to NULL).
SELECT DISTINCT * FROM (
SELECT
  CASE WHEN lower(trim(order_id)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE order_id END AS order_id,
  CASE WHEN lower(trim(order_date)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE order_date END AS order_date,
  CASE WHEN lower(trim(customer_name)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE customer_name END AS customer_name,
  CASE WHEN lower(trim(email)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE email END AS email,
  CASE WHEN lower(trim(country)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE country END AS country,
  CASE WHEN lower(trim(category)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE category END AS category,
  CASE WHEN lower(trim(quantity)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE quantity END AS quantity,
  CASE WHEN lower(trim(unit_price)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE unit_price END AS unit_price,
  CASE WHEN lower(trim(customer_age)) IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan') THEN NULL ELSE customer_age END AS customer_age
FROM crm_extract
)
