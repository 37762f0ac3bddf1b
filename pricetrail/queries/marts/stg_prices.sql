SELECT price_id, product_id, price, coalesce(price_rub, price) AS price_rub, upper(currency) AS currency,
       ${utc_date: collected_at} AS collected_date, collected_at, availability
FROM prices
