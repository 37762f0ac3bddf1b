SELECT product_id, name, brand, category, source, price_rub, availability, collected_at
FROM products JOIN (${newest_observations}) USING (product_id)
WHERE source = 'shop_alder'
ORDER BY collected_at DESC
