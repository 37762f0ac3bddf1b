SELECT product_id, price_prev, price_latest, change_pct, ${alert_message} AS message
FROM (${ranked_price_changes})
WHERE place <= 50 AND abs(change_pct) >= 15
