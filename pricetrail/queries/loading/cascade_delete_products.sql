WITH all_rows AS (
    SELECT 'products' AS table_name, product_id, NULL AS money FROM products
    UNION ALL SELECT 'prices', product_id, price_rub FROM prices
    UNION ALL SELECT 'price_history', product_id, avg_price FROM price_history
),
marked AS (SELECT *, product_id IN (SELECT product_id FROM products WHERE source = 'shop_damson') AS doomed FROM all_rows)
SELECT table_name, count(*) FILTER (doomed) AS rows_deleted, count(*) FILTER (NOT doomed) AS rows_left,
       count(DISTINCT product_id) FILTER (NOT doomed) AS products_left,
       CAST(sum(money) FILTER (NOT doomed) AS DECIMAL(28, 2)) AS money_left
FROM (VALUES ('products'), ('prices'), ('price_history')) AS names (table_name) LEFT JOIN marked USING (table_name)
GROUP BY table_name
