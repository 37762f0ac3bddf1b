SELECT collector, collected_at, 'success' AS status, count(*) AS records_count,
       count(DISTINCT (external_id, source)) AS listings, count(*) FILTER (availability) AS available
FROM offers
GROUP BY collector, collected_at
