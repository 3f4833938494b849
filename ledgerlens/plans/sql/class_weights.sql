-- Balanced class weights on the training rows.
WITH s AS (SELECT *, CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag FROM subscribers), n AS (SELECT COUNT(*) AS n, COUNT(*) - CAST(ceil(0.25 * COUNT(*)) AS BIGINT) AS tr FROM s), k AS (SELECT churn_flag, COUNT(*) AS nk FROM s GROUP BY churn_flag), f AS (SELECT k.churn_flag, k.nk, (n.tr * k.nk) // n.n AS fl, (n.tr * k.nk) % n.n AS rem, n.tr FROM k, n), q AS (SELECT churn_flag, nk, fl + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, churn_flag DESC) <= tr - SUM(fl) OVER () THEN 1 ELSE 0 END AS train_k FROM f), r AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY churn_flag ORDER BY ('0x' || substr(md5('42:' || customer_id), 1, 8))::BIGINT, customer_id) AS rn FROM s), sp AS (SELECT r.*, CASE WHEN r.rn <= q.nk - q.train_k THEN 'test' ELSE 'train' END AS split FROM r JOIN q ON r.churn_flag = q.churn_flag)
SELECT CAST(churn_flag AS INTEGER) AS churn_flag, CAST(COUNT(*) AS BIGINT) AS rows,
       SUM(COUNT(*)) OVER () / (2.0 * COUNT(*)) AS weight
FROM sp WHERE split = 'train' GROUP BY churn_flag
