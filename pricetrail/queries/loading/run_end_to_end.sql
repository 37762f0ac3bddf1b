WITH merged_rates AS (${ingest_fx_rates}),
newest AS (${newest_usable_offers}),
staged AS (
    SELECT offer.*, stored.name AS stored_name, stored.product_id AS stored_id
    FROM (${with_rouble_price: newest; merged_rates; 2024-03-31}) AS offer
    LEFT JOIN products AS stored USING (external_id, source)
),
-- A staged offer's id stands in for the id of its product, which may be a fresh one.
earlier AS (
    SELECT offer_id AS product_id, prices.collected_at, price_id, prices.price_rub
    FROM staged JOIN prices ON prices.product_id = stored_id
),
observations AS (
    FROM earlier
    UNION ALL
    FROM (SELECT offer_id AS product_id, collected_at, NULL AS price_id, price_rub FROM staged)
    ANTI JOIN earlier USING (product_id, collected_at)
),
figures AS (
    SELECT product_id, count(*) AS observations,
           ${mean_money: price_rub; FILTER (CAST(timezone('UTC', collected_at) AS DATE) = DATE '2024-03-31')} AS mean,
           bool_or(${utc_date: collected_at} = DATE '2024-03-31') AS observed_today
    FROM observations GROUP BY product_id
)
SELECT external_id, source, CASE WHEN observed_at > collected_at THEN stored_name ELSE name END AS name, observations,
       CASE WHEN observed_today THEN mean ELSE avg_price END AS day_avg_price,
       price_latest, price_prev, change_pct, coalesce(abs(change_pct) >= 15, false) AS alerted
FROM staged
JOIN figures ON figures.product_id = offer_id
JOIN (${two_newest_prices: observations}) AS moves ON moves.product_id = offer_id
LEFT JOIN price_history ON price_history.product_id = stored_id AND history_date = DATE '2024-03-31'
