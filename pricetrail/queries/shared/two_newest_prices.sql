SELECT *, ${percent_change: price_prev; price_latest} AS change_pct
FROM (
    SELECT product_id, collected_at AS observed_at, price_rub AS price_latest,
           lead(price_rub) OVER newest_first AS price_prev
    FROM $1
    WINDOW newest_first AS (PARTITION BY product_id ORDER BY collected_at DESC, price_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
