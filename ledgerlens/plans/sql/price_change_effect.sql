WITH once AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_lines),
l AS (SELECT o.order_date, s.* FROM once s JOIN retail_orders o USING (order_id)
      WHERE o.status = 'completed' AND s.unit_price IS NOT NULL),
p AS (SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date, order_item_id) AS earlier FROM l)
SELECT product_id,
       CASE WHEN earlier IS NULL THEN 'first' WHEN unit_price > earlier THEN 'rise'
            WHEN unit_price < earlier THEN 'cut' ELSE 'same' END AS direction,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS revenue,
       sum(quantity * (unit_price - earlier)) AS price_effect
FROM p GROUP BY ALL
