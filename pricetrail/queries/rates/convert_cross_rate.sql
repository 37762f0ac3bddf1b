WITH quoted AS (
    SELECT target_currency, rate FROM currency_rates
    WHERE base_currency = 'EUR' AND rate_date <= DATE '2024-03-31'
    QUALIFY rate_date = max(rate_date) OVER ()
),
rates AS (SELECT * FROM quoted WHERE target_currency <> 'EUR' AND rate <> 0 UNION ALL SELECT 'EUR', 1),
priced AS (
    SELECT DISTINCT offer_id, price, upper(coalesce(currency, 'RUB')) AS currency
    FROM offers WHERE ${to_money: price} IS NOT NULL
),
rated AS (
    SELECT priced.*, rate, (SELECT rate FROM rates WHERE target_currency = 'RUB') AS rouble_rate
    FROM priced LEFT JOIN rates ON target_currency = currency AND currency <> 'RUB'
)
SELECT offer_id, currency,
       CASE WHEN rate IS NULL OR rouble_rate IS NULL THEN ${to_money: price}
            ELSE ${exchange: price; rate; rouble_rate} END AS price_rub,
       CASE WHEN currency = 'RUB' THEN 'rub'
            WHEN rate IS NULL OR rouble_rate IS NULL THEN 'no_rate' ELSE 'converted' END AS fx_status
FROM rated
