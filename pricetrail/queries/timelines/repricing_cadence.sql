WITH spells AS (
    SELECT *, lead(price_rub) OVER (PARTITION BY product_id ORDER BY valid_from) AS next_price FROM (${price_spells})
)
SELECT source, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (valid_to IS NOT NULL) AS repriced_products,
       count(*) FILTER (next_price > price_rub) AS rises, count(*) FILTER (next_price < price_rub) AS falls,
       avg(epoch_us(valid_to) // 1000000 - epoch_us(valid_from) // 1000000) / 3600 AS mean_hours_held
FROM spells JOIN (${stg_products}) USING (product_id)
GROUP BY source
