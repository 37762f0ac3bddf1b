WITH on_sale AS (
    SELECT product_id, ${normalized_name: name} AS name_normalized, ${clean_label: source} AS source, price_rub
    FROM products JOIN (${newest_observations}) USING (product_id)
    WHERE availability AND price_rub > 0
),
articles AS (
    SELECT name_normalized, count(*) AS listings, count(DISTINCT source) AS sources,
           min(price_rub) AS min_price, max(price_rub) AS max_price,
           first(product_id ORDER BY price_rub, product_id) AS cheapest_product_id,
           first(source ORDER BY price_rub, product_id) AS cheapest_source
    FROM on_sale WHERE trim(name_normalized, ' ') <> '' GROUP BY name_normalized
)
SELECT *, ${percent_change: min_price; max_price} AS spread_pct FROM articles WHERE sources >= 2
