-- Ledger rows of calendar 2023 in Northeast or Pacific and Furniture or Electronics, any segment.
SELECT * FROM sales_ledger WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND region IN ('Northeast', 'Pacific') AND category IN ('Furniture', 'Electronics')
