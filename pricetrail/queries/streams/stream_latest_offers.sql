SELECT external_id, source, offer_id, collected_at, name, price, currency, availability
FROM (${usable_offers: offers})
QUALIFY row_number() OVER (PARTITION BY external_id, source ORDER BY collected_at DESC NULLS LAST, offer_id DESC) = 1
