SELECT category, source, ${mean_money: price_rub;} AS avg_price_rub, count(DISTINCT product_id) AS products_count
FROM prices JOIN products USING (product_id)
WHERE collected_at >= TIMESTAMPTZ '2024-03-01 23:00:00+00'
GROUP BY category, source
ORDER BY avg_price_rub DESC NULLS FIRST
