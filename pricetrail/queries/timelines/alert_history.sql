WITH moves AS (
    SELECT product_id, collected_at, lag(collected_at) OVER by_time AS prev_collected_at,
           lag(price_rub) OVER by_time AS price_prev, price_rub AS price_latest
    FROM (${unrepeated_prices})
    WINDOW by_time AS (PARTITION BY product_id ORDER BY collected_at)
)
SELECT *, ${percent_change: price_prev; price_latest} AS change_pct FROM moves WHERE abs(change_pct) >= 15
