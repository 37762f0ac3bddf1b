SELECT *, CAST(row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS INTEGER) AS place
FROM (
    SELECT 'source' AS facet, source AS facet_value FROM products
    UNION SELECT 'brand', brand FROM products
    UNION SELECT 'category', category FROM products
)
WHERE facet_value IS NOT NULL
