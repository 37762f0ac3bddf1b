SELECT collected_date, category, source, ${mean_money: price_rub;} AS avg_price_rub,
       min(price_rub) AS min_price_rub, max(price_rub) AS max_price_rub, count(*) AS observations
FROM (${stg_prices}) JOIN (${stg_products}) USING (product_id)
GROUP BY 1, 2, 3
