-- The result of load_staged_offers, with a null product_id where any fresh id will do.
WITH staged AS (${newest_usable_offers}),
compared AS (
    SELECT offer.*, product.product_id, product,
           EXISTS (FROM prices WHERE product_id = product.product_id AND collected_at > offer.collected_at) AS outdated,
           EXISTS (FROM prices WHERE product_id = product.product_id AND collected_at = offer.collected_at) AS seen
    FROM (${with_rouble_price: staged; currency_rates; 2024-03-31}) AS offer
    LEFT JOIN products AS product USING (external_id, source)
)
SELECT external_id, source, product_id, product_id IS NULL AS new_product,
       CASE WHEN outdated THEN product.name ELSE name END AS name,
       CASE WHEN outdated THEN product.category ELSE coalesce(category, '') END AS category,
       CASE WHEN outdated THEN product.brand ELSE coalesce(brand, '') END AS brand,
       collected_at, ${to_money: price} AS price, price_rub, currency, availability, NOT seen AS appended
FROM compared
