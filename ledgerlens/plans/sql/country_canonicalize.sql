-- Distinct non-missing country texts and their canonical country (unknown -> NULL).
WITH t AS (SELECT DISTINCT country AS raw_country FROM crm_extract
           WHERE country IS NOT NULL AND lower(trim(country)) NOT IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan'))
SELECT raw_country,
       CASE lower(trim(raw_country))
         WHEN 'germany' THEN 'Germany' WHEN 'de' THEN 'Germany' WHEN 'deutschland' THEN 'Germany'
         WHEN 'france' THEN 'France' WHEN 'fr' THEN 'France'
         WHEN 'uk' THEN 'UK' WHEN 'united kingdom' THEN 'UK' WHEN 'u.k.' THEN 'UK' WHEN 'england' THEN 'UK'
         WHEN 'netherlands' THEN 'Netherlands' WHEN 'nl' THEN 'Netherlands' WHEN 'the netherlands' THEN 'Netherlands'
         WHEN 'spain' THEN 'Spain' WHEN 'es' THEN 'Spain' WHEN 'españa' THEN 'Spain'
       END AS country
FROM t
