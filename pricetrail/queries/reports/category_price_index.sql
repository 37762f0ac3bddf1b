WITH closing AS (
    SELECT product_id, ${utc_date: collected_at} AS day, price_rub FROM prices
    WHERE price_rub > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY collected_at DESC, price_id DESC) = 1
),
ratios AS (
    SELECT category, today.day AS index_date, count(*) AS matched_products,
           geomean(today.price_rub / yesterday.price_rub) AS day_ratio
    FROM closing AS today
    JOIN (${stg_products}) USING (product_id)
    JOIN closing AS yesterday ON yesterday.product_id = today.product_id AND yesterday.day = today.day - 1
    WHERE today.price_rub < 10 * yesterday.price_rub AND yesterday.price_rub < 10 * today.price_rub
    GROUP BY 1, 2
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY category ORDER BY index_date) AS price_index FROM ratios
