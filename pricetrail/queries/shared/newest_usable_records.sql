SELECT * FROM (${usable_offers: $1})
QUALIFY row_number() OVER (
    PARTITION BY external_id, source ORDER BY collected_at DESC NULLS LAST, raw_file DESC, record_index DESC) = 1
