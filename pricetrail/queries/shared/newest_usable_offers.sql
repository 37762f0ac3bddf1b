SELECT * REPLACE (coalesce(collected_at, TIMESTAMPTZ '2024-03-31 23:00:00+00') AS collected_at)
FROM (
    SELECT * FROM (${usable_offers: offers})
    QUALIFY row_number() OVER (PARTITION BY external_id, source ORDER BY collected_at DESC NULLS LAST, offer_id DESC) = 1
)
