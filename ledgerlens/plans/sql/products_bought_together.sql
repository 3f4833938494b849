-- Pairs of catalogued products in the same completed order, with their lift over chance.
WITH baskets AS (
    SELECT DISTINCT l.order_id, l.product_id
    FROM order_lines l
    JOIN retail_orders o ON o.order_id = l.order_id AND o.status = 'completed'
    JOIN product_catalog p ON p.product_id = l.product_id),
sold AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs
JOIN sold a ON a.product_id = product_a
JOIN sold b ON b.product_id = product_b
