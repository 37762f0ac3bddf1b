WITH collected AS (
    SELECT ${run_start: collected_at} AS run_start, collector, external_id, name, price, currency, availability,
           false AS is_fallback
    FROM offers
),
runs AS (SELECT run_start, list(DISTINCT collector) AS present FROM collected WHERE run_start IS NOT NULL GROUP BY 1)
SELECT * FROM collected
UNION ALL
SELECT run_start, source, external_id, name, price, 'RUB', true, true
FROM runs JOIN substitute_offers ON NOT list_contains(present, source)
