-- Conversion rate per arm with its 1.96 normal-approximation margin.
WITH a AS (SELECT "group", COUNT(user_id) AS n, CAST(SUM(converted) AS DOUBLE) / COUNT(*) AS rate
           FROM experiment_sessions WHERE "group" IN ('control', 'treatment') GROUP BY "group")
SELECT "group", rate, 1.96 * sqrt(rate * (1 - rate) / n) AS margin FROM a
