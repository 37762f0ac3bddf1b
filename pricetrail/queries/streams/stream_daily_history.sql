WITH observed AS (${daily_price_history})
SELECT * FROM observed
UNION ALL
SELECT * FROM price_history ANTI JOIN observed USING (product_id, history_date)
