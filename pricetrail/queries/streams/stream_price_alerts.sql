WITH unrepeated AS (${unrepeated_prices})
SELECT product_id, observed_at, price_prev, price_latest, change_pct, ${alert_message} AS message
FROM (${two_newest_prices: unrepeated}) JOIN products USING (product_id)
WHERE abs(change_pct) >= 15
