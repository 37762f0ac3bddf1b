WITH records AS (${scan_raw_batches}),
newest AS (${newest_usable_records: records})
SELECT external_id, source, name, category, brand, price, currency, availability, url, raw_file, collected_at,
       price_rub, ${normalized_name: name} AS name_normalized
FROM (${with_rouble_price: newest; currency_rates; 2024-03-31})
