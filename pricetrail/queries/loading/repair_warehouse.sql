WITH converted AS (
    SELECT kept.* REPLACE (
               CASE WHEN price_rub <> price THEN price_rub
                    WHEN upper(kept.currency) = 'RUB' THEN price
                    ELSE coalesce(repriced_rub, price_rub) END AS price_rub),
           kept.price_rub AS stored_rub
    FROM (${unrepeated_prices}) AS kept LEFT JOIN (${reprice_at_daily_rate}) USING (price_id)
),
slips AS (WITH prices AS (FROM converted) FROM (${price_outliers})),
history AS (WITH prices AS (FROM converted ANTI JOIN slips USING (price_id)) FROM (${daily_price_history})),
repairs AS (
    SELECT prices.product_id, ${utc_date: prices.collected_at} AS history_date,
           count(*) - count(converted.price_id) AS repeats,
           count(*) FILTER (converted.price_rub IS DISTINCT FROM stored_rub) AS repriced, count(reason) AS quarantined
    FROM prices
    LEFT JOIN converted ON converted.price_id = prices.price_id
    LEFT JOIN slips ON slips.price_id = prices.price_id
    GROUP BY 1, 2
)
FROM repairs LEFT JOIN history USING (product_id, history_date)
