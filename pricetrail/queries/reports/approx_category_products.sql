WITH sightings AS (SELECT DISTINCT product_id, ${utc_date: collected_at} AS day FROM prices)
SELECT report_date, category, source, count(DISTINCT product_id) AS approx_products
FROM (SELECT product_id, day + CAST(unnest(range(30)) AS INTEGER) AS report_date FROM sightings)
JOIN products USING (product_id)
WHERE report_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY 1, 2, 3
