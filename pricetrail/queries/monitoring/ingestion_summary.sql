WITH entries AS (
    SELECT *, ${utc_date: ingested_at} AS log_date, status = 'success' AS succeeded,
           succeeded AND file_path IS NOT NULL AND row_number() OVER (
               PARTITION BY source, log_date, file_path, status ORDER BY coalesce(records_count, 0) DESC) = 1 AS counts
    FROM (SELECT DISTINCT * FROM raw_ingestion_log)
)
SELECT source, log_date, count(*) AS entries, count(*) FILTER (NOT succeeded) AS errors,
       count(*) FILTER (counts) AS files, CAST(coalesce(sum(records_count) FILTER (counts), 0) AS BIGINT) AS records,
       CAST(count(DISTINCT ${run_start: ingested_at}) FILTER (succeeded) AS INTEGER) AS runs_delivered
FROM entries
GROUP BY source, log_date
