SELECT CAST(row_number() OVER (ORDER BY change_pct DESC NULLS LAST, product_id) AS INTEGER) AS place,
       product_id, name, brand, category, source, price_latest, price_prev,
       CAST(price_latest - price_prev AS DECIMAL(13, 2)) AS price_delta, change_pct
FROM (${two_newest_prices: prices}) JOIN products USING (product_id)
WHERE price_latest IS NOT NULL AND price_prev IS NOT NULL
