WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at)
            - row_number() OVER (PARTITION BY product_id, price_rub ORDER BY collected_at) AS spell
    FROM (${unrepeated_prices})
    WHERE price_rub IS NOT NULL
)
SELECT product_id, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY product_id ORDER BY min(collected_at)) AS valid_to,
       max(collected_at) AS last_seen_at, price_rub, count(*) AS observations
FROM numbered
GROUP BY product_id, price_rub, spell
