WITH dated AS (
    SELECT * FROM (${usable_offers: offers})
    WHERE collected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY external_id, source, collected_at ORDER BY offer_id DESC) = 1
)
SELECT external_id, source, collected_at, product_id IS NULL AS new_product, ${to_money: price} AS price,
       price_rub, currency, availability
FROM (${with_rouble_price: dated; currency_rates; 2024-03-31})
LEFT JOIN products USING (external_id, source)
ANTI JOIN prices USING (product_id, collected_at)
