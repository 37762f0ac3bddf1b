SELECT product_id, name, category, brand, source, price, price_rub, currency, collected_at, availability
FROM products JOIN (${newest_observations}) USING (product_id)
