WITH staged AS (
    FROM (${staged_by_run: 2024-03-29; 06:00:00}) UNION ALL FROM (${staged_by_run: 2024-03-31; 18:00:00})
)
SELECT * FROM staged
ANTI JOIN (FROM products JOIN prices USING (product_id)) USING (external_id, source, collected_at)
QUALIFY run_at = min(run_at) OVER (PARTITION BY external_id, source, collected_at)
