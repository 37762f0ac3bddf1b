SELECT file_path,
       CASE WHEN document IS NOT NULL THEN CAST(coalesce(json_array_length(document, 'records'), 0) AS BIGINT) END
           AS actual_count,
       CASE WHEN json_type(document, 'records_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> 'records_count' AS BIGINT) END AS declared_count,
       logged_count,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN declared_count IS DISTINCT FROM actual_count THEN 'miscounted'
            WHEN logged_count IS NULL THEN 'unlogged'
            WHEN logged_count <> actual_count THEN 'log_differs' ELSE 'ok' END AS verdict
FROM (${batch_documents}) LEFT JOIN (${logged_counts}) USING (file_path)
