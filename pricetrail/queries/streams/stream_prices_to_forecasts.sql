WITH final AS (${stream_daily_history}),
forecasts AS (WITH price_history AS (FROM final) FROM (${stream_forecast_refresh})),
revisions AS (
    SELECT product_id, count(*) FILTER (final.avg_price IS DISTINCT FROM price_history.avg_price) AS revised
    FROM price_history JOIN final USING (product_id, history_date)
    GROUP BY product_id
)
SELECT product_id, points, coalesce(revised, 0) AS revised_days, last_date, last_avg_price, price_in_1_day, price_in_7_days
FROM forecasts
JOIN (SELECT product_id, history_date AS last_date, avg_price AS last_avg_price FROM final) USING (product_id, last_date)
LEFT JOIN revisions USING (product_id)
