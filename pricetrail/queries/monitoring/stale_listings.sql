SELECT product_id, source, collected_at AS last_seen_at, price_rub AS last_price_rub,
       CAST((epoch_us(TIMESTAMPTZ '2024-03-31 23:00:00+00') - epoch_us(collected_at)) // 86400000000 AS INTEGER)
           AS days_silent
FROM products LEFT JOIN (${newest_observations}) USING (product_id)
WHERE collected_at IS NULL OR collected_at < TIMESTAMPTZ '2024-03-24 23:00:00+00'
