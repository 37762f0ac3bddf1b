-- The result of upsert_products, with a null product_id where any fresh id will do.
WITH changed AS (
    SELECT product.product_id, external_id, source, offer.name,
           coalesce(offer.category, '') AS category, coalesce(offer.brand, '') AS brand,
           CASE WHEN product.product_id IS NULL THEN TIMESTAMPTZ '2024-03-31 23:00:00+00' ELSE created_at END AS created_at,
           TIMESTAMPTZ '2024-03-31 23:00:00+00' AS updated_at,
           CASE WHEN product.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM (${newest_usable_offers}) AS offer
    LEFT JOIN products AS product USING (external_id, source)
    WHERE NOT EXISTS (FROM prices WHERE product_id = product.product_id AND collected_at > offer.collected_at)
)
SELECT * FROM changed
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM products ANTI JOIN changed USING (product_id) WHERE external_id IS NOT NULL
