SELECT DISTINCT offer_id, upper(coalesce(currency, 'RUB')) AS currency, price_rub,
       CASE WHEN upper(coalesce(currency, 'RUB')) = 'RUB' THEN 'rub'
            WHEN converted THEN 'converted' ELSE 'no_rate' END AS fx_status
FROM (${with_rouble_price: offers; currency_rates; 2024-03-31})
WHERE ${to_money: price} IS NOT NULL
