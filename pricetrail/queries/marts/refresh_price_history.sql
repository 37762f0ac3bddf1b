WITH fresh AS (FROM (${daily_price_history}) WHERE history_date = DATE '2024-03-26')
SELECT *, 'updated' AS outcome FROM fresh SEMI JOIN price_history USING (product_id, history_date)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN price_history USING (product_id, history_date)
UNION ALL SELECT *, 'kept' FROM price_history ANTI JOIN fresh USING (product_id, history_date)
