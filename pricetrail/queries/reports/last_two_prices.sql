SELECT product_id, observed_at, price_latest, price_prev,
       CAST(price_latest - price_prev AS DECIMAL(13, 2)) AS price_delta, change_pct
FROM (${two_newest_prices: prices})
