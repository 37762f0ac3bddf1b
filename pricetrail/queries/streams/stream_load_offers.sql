WITH records AS (FROM (${scan_raw_batches}) JOIN (SELECT file_path AS raw_file, landed_at FROM raw_batches) USING (raw_file)),
stored AS (FROM products JOIN prices USING (product_id)),
appended AS (
    SELECT * FROM (${usable_offers: records}) ANTI JOIN stored USING (external_id, source, collected_at)
    WHERE collected_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY external_id, source, collected_at ORDER BY landed_at, raw_file, record_index DESC) = 1
),
labels AS (
    FROM (
        SELECT external_id, source, collected_at, name, category, brand FROM stored
        UNION ALL
        SELECT external_id, source, collected_at, name, coalesce(category, ''), coalesce(brand, '') FROM appended
    )
    QUALIFY row_number() OVER (PARTITION BY external_id, source ORDER BY collected_at DESC) = 1
)
SELECT external_id, source, observation.collected_at, price_rub, availability, raw_file,
       labels.name, labels.category, labels.brand
FROM (${with_rouble_price: appended; currency_rates; 2024-03-31}) AS observation JOIN labels USING (external_id, source)
