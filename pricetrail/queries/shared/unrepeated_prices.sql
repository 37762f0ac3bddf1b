SELECT * FROM prices QUALIFY price_id = max(price_id) OVER (PARTITION BY product_id, collected_at)
