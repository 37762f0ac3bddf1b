WITH linked AS (
    SELECT *, count(*) FILTER (availability) OVER by_time AS spell, lag(price_rub) OVER by_time AS previous_price,
           lead(price_rub) OVER by_time AS next_price, lead(collected_at) OVER by_time AS next_time
    FROM (${unrepeated_prices})
    WINDOW by_time AS (PARTITION BY product_id ORDER BY collected_at)
)
SELECT product_id, min(collected_at) AS out_from, last(next_time ORDER BY collected_at) AS back_at,
       count(*) AS observations, first(previous_price ORDER BY collected_at) AS price_before,
       last(next_price ORDER BY collected_at) AS price_after
FROM linked
WHERE NOT availability
GROUP BY product_id, spell
