SELECT product_id, collected_at, price_id, price, price_rub, currency, availability,
       count(*) OVER repeats - 1 AS removed,
       count(DISTINCT (price, availability)) OVER repeats > 1 AS conflicting
FROM prices
WINDOW repeats AS (PARTITION BY product_id, collected_at)
QUALIFY price_id = max(price_id) OVER repeats
