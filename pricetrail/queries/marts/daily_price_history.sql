SELECT product_id, ${utc_date: collected_at} AS history_date,
       min(price_rub) AS min_price, max(price_rub) AS max_price, ${mean_money: price_rub;} AS avg_price,
       CASE WHEN bool_or(availability) THEN 'in_stock' ELSE 'out_of_stock' END AS availability_status,
       count(*) AS observations_count
FROM prices
GROUP BY 1, 2
