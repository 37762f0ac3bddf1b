SELECT DISTINCT source, brand, category FROM products ORDER BY ALL NULLS LAST
