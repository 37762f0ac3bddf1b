SELECT fresh.*, CASE WHEN stored.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       stored.avg_price AS old_avg_price
FROM (${daily_price_history}) AS fresh LEFT JOIN price_history AS stored USING (product_id, history_date)
