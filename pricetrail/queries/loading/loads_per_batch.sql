WITH newest AS (${newest_usable_offers}),
listings AS (SELECT external_id, source, min(product_id) AS product_id FROM products GROUP BY 1, 2),
appended AS (
    SELECT offer_id, price_rub FROM (${with_rouble_price: newest; currency_rates; 2024-03-31})
    LEFT JOIN listings USING (external_id, source)
    ANTI JOIN prices USING (product_id, collected_at)
),
delivered AS (SELECT collector, collected_at, offer_id, count(*) AS copies FROM offers GROUP BY 1, 2, 3)
SELECT collector, collected_at, CAST(sum(copies) AS BIGINT) AS logged_count, logged_count AS found_count,
       count(appended.offer_id) AS loaded, CAST(sum(price_rub) AS DECIMAL(28, 2)) AS loaded_rub
FROM delivered LEFT JOIN appended ON appended.offer_id = delivered.offer_id
GROUP BY collector, collected_at
