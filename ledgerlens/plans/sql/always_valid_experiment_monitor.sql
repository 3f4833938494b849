WITH kept AS (SELECT * FROM experiment_sessions WHERE user_id IS NOT NULL AND "group" IN ('control', 'treatment')),
first AS (SELECT user_id, min(date) AS date FROM kept GROUP BY user_id),
users AS (SELECT date, min("group") AS arm, max(converted) AS converted FROM kept JOIN first USING (user_id, date)
          GROUP BY user_id, date HAVING count(DISTINCT "group") = 1),
days AS (SELECT DISTINCT date FROM kept),
sums AS (SELECT d.date, count(*) FILTER (arm = 'control') AS n_c, count(*) FILTER (arm = 'treatment') AS n_t,
                avg(converted) FILTER (arm = 'control') AS rate_c, avg(converted) FILTER (arm = 'treatment') AS rate_t
         FROM days d LEFT JOIN users u ON u.date <= d.date GROUP BY d.date),
v AS (SELECT *, rate_t - rate_c AS lift, 0.0001 AS w,
             nullif(rate_c * (1 - rate_c) / nullif(n_c, 0) + rate_t * (1 - rate_t) / nullif(n_t, 0), 0) AS v FROM sums),
e AS (SELECT *, sqrt(v * (v + w) / w * ln((v + w) / (0.0025 * v))) AS reach,
             sqrt((v + w) / v) * exp(-w * lift * lift / (2 * v * (v + w))) AS evidence FROM v)
SELECT date, n_c, n_t, rate_c, rate_t, lift, lift - reach AS ci_low, lift + reach AS ci_high,
       least(1.0, coalesce(min(evidence) OVER (ORDER BY date), 1.0)) AS p_value
FROM e
