WITH known AS (
    SELECT *, ${utc_date: collected_at} AS observed_on FROM prices
    WHERE price_rub IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, observed_on ORDER BY collected_at DESC, price_id DESC) = 1
),
calendar AS (
    SELECT product_id, DATE '2024-03-01' + CAST(unnest(range(31)) AS INTEGER) AS price_date
    FROM (SELECT DISTINCT product_id FROM known)
)
SELECT calendar.product_id, price_date, price_rub, availability, collected_at AS observed_at,
       CAST(price_date - observed_on AS INTEGER) AS age_days
FROM calendar ASOF JOIN known ON calendar.product_id = known.product_id AND price_date >= observed_on
