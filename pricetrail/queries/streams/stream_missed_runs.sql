WITH delivered AS (
    SELECT DISTINCT source, ${run_start: ingested_at} AS run_start
    FROM raw_ingestion_log WHERE status = 'success' AND records_count > 0 AND ingested_at IS NOT NULL
),
gaps AS (
    SELECT source, run_start + INTERVAL 6 HOURS AS missed_from,
           lead(run_start) OVER (PARTITION BY source ORDER BY run_start) AS resumed_at
    FROM delivered
)
SELECT *, CAST((epoch(resumed_at) - epoch(missed_from)) / 21600 AS INTEGER) AS missed_runs
FROM gaps
WHERE resumed_at > missed_from
