SELECT category, CAST(date_trunc('week', ${utc_date: collected_at}) AS DATE) AS week_start,
       list(price_rub ORDER BY price_rub) AS ascending
FROM prices JOIN (${stg_products}) USING (product_id)
WHERE price_rub > 0
GROUP BY 1, 2
