SELECT ${run_start: collected_at} AS run_start, category, source, count(*) AS observations,
       count(*) FILTER (availability) AS available, min(price_rub) AS min_price_rub, max(price_rub) AS max_price_rub,
       ${mean_money: price_rub;} AS avg_price_rub
FROM (${stg_prices}) JOIN (${stg_products}) USING (product_id)
GROUP BY 1, 2, 3
