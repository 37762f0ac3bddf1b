SELECT product_id, external_id, trim(name, ' ') AS name, ${clean_label: category} AS category,
       ${clean_label: brand} AS brand, ${clean_label: source} AS source, created_at, updated_at
FROM products
