WITH compared AS (
    SELECT product_id, collected_at, lag(price_rub) OVER (PARTITION BY product_id ORDER BY collected_at) AS price_prev,
           price_rub,
           min(price_rub) OVER (PARTITION BY product_id ORDER BY ${utc_date: collected_at}
               RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS low_30d
    FROM (${unrepeated_prices})
    WHERE price_rub > 0
)
SELECT *, CASE WHEN low_30d IS NULL THEN 'unknown' WHEN price_rub < low_30d THEN 'real' ELSE 'inflated' END AS verdict
FROM compared
WHERE price_rub <= 0.85 * price_prev
