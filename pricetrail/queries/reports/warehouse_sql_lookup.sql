SELECT price_id, product_id, name, brand, price, price_rub, currency, collected_at, availability
FROM prices JOIN products USING (product_id)
WHERE ${utc_date: collected_at} = DATE '2024-03-15' AND source = 'shop_alder' AND category = 'Посуда'
