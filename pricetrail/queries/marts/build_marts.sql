SELECT model_name, row_count, CAST(money_total AS DECIMAL(28, 2)) AS money_total
FROM (
    SELECT 'stg_products' AS model_name, count(*) AS row_count, NULL AS money_total FROM (${stg_products})
    UNION ALL SELECT 'stg_prices', count(*), sum(price_rub) FROM (${stg_prices})
    UNION ALL SELECT 'daily_category_prices', count(*), sum(avg_price_rub) FROM (${daily_category_prices})
    UNION ALL SELECT 'price_trends', count(*), sum(avg_price_day_over_day) FROM (${price_trends})
)
