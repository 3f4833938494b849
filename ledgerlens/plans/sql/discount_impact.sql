-- Line count and mean profit per exact discount value.
SELECT discount, CAST(CAST(ROUND(discount * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS label,
       CAST(COUNT(order_id) AS BIGINT) AS orders, CAST(SUM(profit) AS DOUBLE) / COUNT(profit) AS avg_profit
FROM sales_ledger GROUP BY discount
