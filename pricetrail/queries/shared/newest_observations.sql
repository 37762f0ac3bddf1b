SELECT * FROM prices
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC, price_id DESC) = 1
