WITH g AS (SELECT sub_category,
                  coalesce(sum(profit) FILTER (year(order_date) = 2023), 0) AS p0,
                  coalesce(sum(profit) FILTER (year(order_date) = 2024), 0) AS p1,
                  coalesce(sum(sales) FILTER (year(order_date) = 2023), 0)::DOUBLE AS s0,
                  coalesce(sum(sales) FILTER (year(order_date) = 2024), 0)::DOUBLE AS s1
           FROM sales_ledger WHERE year(order_date) IN (2023, 2024) GROUP BY sub_category),
t AS (SELECT *, sum(s1) OVER () / nullif(sum(s0) OVER (), 0) AS g FROM g)
SELECT sub_category, p0 AS profit_0, p1 AS profit_1,
       CASE WHEN g IS NULL THEN NULL WHEN s0 = 0 THEN 0 ELSE p0 * (g - 1) END AS growth_effect,
       CASE WHEN g IS NULL THEN NULL WHEN s0 = 0 THEN p1 - p0 ELSE (s1 - g * s0) * p0 / s0 END AS mix_effect,
       CASE WHEN g IS NULL THEN NULL WHEN s0 = 0 THEN 0 ELSE p1 - s1 * p0 / s0 END AS margin_effect
FROM t
