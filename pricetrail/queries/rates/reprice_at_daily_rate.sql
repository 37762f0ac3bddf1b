WITH repriced AS (
    SELECT price_id, upper(currency) AS currency, rate_date, price_rub, ${exchange: price; rate; 1} AS repriced_rub
    FROM (SELECT *, ${utc_date: collected_at} AS day FROM prices WHERE upper(currency) <> 'RUB')
    ASOF LEFT JOIN (SELECT * FROM currency_rates WHERE base_currency = 'RUB' AND rate > 0)
        ON target_currency = upper(currency) AND day >= rate_date
)
SELECT price_id, currency, rate_date, repriced_rub, CAST(repriced_rub - price_rub AS DECIMAL(13, 2)) AS difference
FROM repriced
