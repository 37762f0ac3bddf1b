SELECT *, CAST(avg_price - lag(avg_price) OVER (PARTITION BY product_id ORDER BY history_date) AS DECIMAL(13, 2))
           AS avg_price_day_over_day
FROM price_history
