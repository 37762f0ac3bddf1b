WITH landed AS (
    SELECT * FROM (${scan_raw_batches})
    WHERE raw_file IN (SELECT file_path FROM raw_batches WHERE landed_at < TIMESTAMPTZ '$1 $2+00')
),
newest AS (${newest_usable_records: landed})
SELECT external_id, source, coalesce(collected_at, TIMESTAMPTZ '$1 $2+00') AS collected_at,
       TIMESTAMPTZ '$1 $2+00' AS run_at, price_rub, availability
FROM (${with_rouble_price: newest; currency_rates; $1})
