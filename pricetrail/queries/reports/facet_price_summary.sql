SELECT grouping(source) = 1 AS all_sources, grouping(brand) = 1 AS all_brands, grouping(category) = 1 AS all_categories,
       source, brand, category, count(*) AS products, count(*) FILTER (availability) AS in_stock,
       min(price_rub) AS min_price, max(price_rub) AS max_price, ${mean_money: price_rub;} AS avg_price
FROM products JOIN (${newest_observations}) USING (product_id)
GROUP BY CUBE (source, brand, category)
HAVING count(*) > 0
