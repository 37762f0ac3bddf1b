WITH ranked AS (
    SELECT product_id, ${utc_date: collected_at} AS history_date,
           row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC, price_id DESC) AS place
    FROM prices
),
days AS (
    SELECT product_id, history_date, count(*) AS observed, history_date < DATE '2024-03-01' AND min(place) > 2 AS moved
    FROM ranked GROUP BY product_id, history_date
),
history AS (SELECT *, true AS moved FROM (${daily_price_history}) UNION ALL BY NAME SELECT *, false AS moved FROM price_history)
SELECT product_id, history_date, if(moved, 0, observed) AS live_rows, if(moved, observed, 0) AS archived_rows,
       min_price, max_price, avg_price, availability_status, observations_count
FROM days LEFT JOIN history USING (product_id, history_date, moved)
