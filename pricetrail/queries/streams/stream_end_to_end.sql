WITH records AS (FROM (${scan_raw_batches}) JOIN (SELECT file_path AS raw_file, landed_at FROM raw_batches) USING (raw_file)),
first_seen AS (
    FROM (${usable_offers: records})
    WHERE collected_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY external_id, source, collected_at ORDER BY landed_at, raw_file, record_index DESC) = 1
),
-- Any unused id will do for a new listing, so these lie beyond those that a table can hold.
listings AS (
    SELECT external_id, source, min(product_id) IS NULL AS created,
           coalesce(min(product_id), 10000000000000000000::HUGEINT + row_number() OVER (ORDER BY external_id, source)) AS product_id
    FROM first_seen LEFT JOIN products USING (external_id, source)
    GROUP BY external_id, source
),
catalogue AS (
    SELECT external_id, source, false AS created, product_id FROM products UNION ALL FROM listings WHERE created
),
loaded AS (
    SELECT price_id, product_id, price_rub, collected_at, availability FROM prices
    UNION ALL
    SELECT 0, product_id, price_rub, collected_at, availability
    FROM (${with_rouble_price: first_seen; currency_rates; 2024-03-31})
    JOIN listings USING (external_id, source)
    ANTI JOIN prices USING (product_id, collected_at)
),
history AS (WITH prices AS (FROM loaded) FROM (${stream_daily_history})),
unrepeated AS (WITH prices AS (FROM loaded) FROM (${unrepeated_prices})),
alerts AS (FROM (${two_newest_prices: unrepeated}) SEMI JOIN catalogue USING (product_id) WHERE abs(change_pct) >= 15)
SELECT CAST(if(created, NULL, product_id) AS BIGINT) AS stored_product_id, external_id, source, history_date,
       min_price, max_price, avg_price, availability_status, observations_count, change_pct AS alert_pct
FROM history LEFT JOIN catalogue USING (product_id) LEFT JOIN alerts USING (product_id)
