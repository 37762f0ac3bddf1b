SELECT * EXCLUDE (collector) FROM offers
QUALIFY row_number() OVER (PARTITION BY external_id, source ORDER BY collected_at DESC NULLS LAST, offer_id DESC) = 1
