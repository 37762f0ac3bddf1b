WITH medians AS (
    SELECT product_id, list(price_rub ORDER BY price_rub)[(count(*) + 1) // 2] AS median_price
    FROM prices WHERE price_rub > 0 GROUP BY product_id
)
SELECT price_id, product_id, price_rub, median_price,
       CASE WHEN price_rub <= 0 THEN 'not_positive'
            WHEN price_rub >= 10 * median_price THEN 'too_high'
            WHEN price_rub <= 0.1 * median_price THEN 'too_low' END AS reason
FROM prices LEFT JOIN medians USING (product_id)
WHERE reason IS NOT NULL
