SELECT history_date, name, source, brand, category, avg_price, min_price, max_price, product_id
FROM price_history JOIN products USING (product_id)
WHERE category = 'Посуда'
ORDER BY history_date
