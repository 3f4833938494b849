-- Absolute and relative lift with the unpooled 1.96 interval.
WITH s AS (
  SELECT COUNT(CASE WHEN "group" = 'control' THEN user_id END) AS n_c,
         COUNT(CASE WHEN "group" = 'treatment' THEN user_id END) AS n_t,
         CAST(SUM(CASE WHEN "group" = 'control' THEN converted END) AS DOUBLE) / COUNT(CASE WHEN "group" = 'control' THEN 1 END) AS rc,
         CAST(SUM(CASE WHEN "group" = 'treatment' THEN converted END) AS DOUBLE) / COUNT(CASE WHEN "group" = 'treatment' THEN 1 END) AS rt
  FROM experiment_sessions WHERE "group" IN ('control', 'treatment')),
e AS (SELECT rt - rc AS abs_lift, rc, sqrt(rc * (1 - rc) / n_c + rt * (1 - rt) / n_t) AS se FROM s)
SELECT abs_lift, CASE WHEN rc <> 0 THEN abs_lift / rc END AS rel_lift, se,
       abs_lift - 1.96 * se AS ci_low, abs_lift + 1.96 * se AS ci_high FROM e
