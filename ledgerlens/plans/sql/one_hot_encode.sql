-- Kept indicator levels learned from the training rows (first level dropped, NULL as 'missing' last).
WITH s AS (SELECT *, CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag FROM subscribers), n AS (SELECT COUNT(*) AS n, COUNT(*) - CAST(ceil(0.25 * COUNT(*)) AS BIGINT) AS tr FROM s), k AS (SELECT churn_flag, COUNT(*) AS nk FROM s GROUP BY churn_flag), f AS (SELECT k.churn_flag, k.nk, (n.tr * k.nk) // n.n AS fl, (n.tr * k.nk) % n.n AS rem, n.tr FROM k, n), q AS (SELECT churn_flag, nk, fl + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, churn_flag DESC) <= tr - SUM(fl) OVER () THEN 1 ELSE 0 END AS train_k FROM f), r AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY churn_flag ORDER BY ('0x' || substr(md5('42:' || customer_id), 1, 8))::BIGINT, customer_id) AS rn FROM s), sp AS (SELECT r.*, CASE WHEN r.rn <= q.nk - q.train_k THEN 'test' ELSE 'train' END AS split FROM r JOIN q ON r.churn_flag = q.churn_flag)
, t AS (SELECT * FROM sp WHERE split = 'train'),
lv AS (SELECT DISTINCT 1 AS ci, 'partner' AS column_name, partner AS level FROM t
  UNION SELECT DISTINCT 2, 'dependents', dependents FROM t
  UNION SELECT DISTINCT 3, 'contract', contract FROM t
  UNION SELECT DISTINCT 4, 'internet_service', internet_service FROM t
  UNION SELECT DISTINCT 5, 'online_security', online_security FROM t
  UNION SELECT DISTINCT 6, 'tech_support', tech_support FROM t
  UNION SELECT DISTINCT 7, 'paperless_billing', paperless_billing FROM t
  UNION SELECT DISTINCT 8, 'payment_method', payment_method FROM t),
o AS (SELECT ci, column_name, COALESCE(level, 'missing') AS level, level IS NULL AS miss,
             ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY level IS NULL, level COLLATE "C") AS r FROM lv)
SELECT column_name, level, column_name || '_' || level AS feature,
       CAST(ROW_NUMBER() OVER (ORDER BY ci, miss, level COLLATE "C") AS INTEGER) AS position
FROM o WHERE r > 1
