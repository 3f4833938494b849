-- Per arm: non-null users, conversions, conversion rate and revenue per row.
SELECT "group", CAST(COUNT(user_id) AS BIGINT) AS users, CAST(SUM(converted) AS BIGINT) AS conversions,
       CAST(SUM(converted) AS DOUBLE) / COUNT(*) AS conv_rate, CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS rev_per_user
FROM experiment_sessions WHERE "group" IN ('control', 'treatment') GROUP BY "group"
