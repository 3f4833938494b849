-- Tenure histogram per churn class: 24 equal bins over the class's own range, empty bins as 0.
WITH s AS (SELECT CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag, tenure_months::DOUBLE AS t
           FROM subscribers WHERE tenure_months IS NOT NULL),
b0 AS (SELECT churn_flag, MIN(t) AS lo0, MAX(t) AS hi0 FROM s GROUP BY churn_flag),
b AS (SELECT churn_flag, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
c AS (SELECT s.churn_flag, LEAST(CAST(floor((s.t - b.lo) * 24 / (b.hi - b.lo)) AS INTEGER) + 1, 24) AS bin,
             COUNT(*) AS n
      FROM s JOIN b ON s.churn_flag = b.churn_flag GROUP BY 1, 2),
spine AS (SELECT b.churn_flag, b.lo, b.hi, CAST(g.bin AS INTEGER) AS bin FROM b, range(1, 25) AS g(bin))
SELECT CAST(spine.churn_flag AS INTEGER) AS churn_flag, spine.bin,
       spine.lo + (spine.bin - 1) * ((spine.hi - spine.lo) / 24) AS bin_low,
       CASE WHEN spine.bin = 24 THEN spine.hi ELSE spine.lo + spine.bin * ((spine.hi - spine.lo) / 24) END AS bin_high,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM spine LEFT JOIN c ON spine.churn_flag = c.churn_flag AND spine.bin = c.bin
