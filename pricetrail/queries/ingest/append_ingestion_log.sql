SELECT file_path, split_part(file_path, '/', 1) AS source,
       CASE WHEN document IS NULL THEN 'error' ELSE 'success' END AS status,
       CAST(coalesce(json_array_length(document, 'records'), 0) AS BIGINT) AS records_count,
       CASE WHEN document IS NULL THEN 'the body is not one complete JSON object' END AS error_message,
       TIMESTAMPTZ '2024-03-31 23:00:00+00' AS ingested_at
FROM (${batch_documents}) ANTI JOIN raw_ingestion_log USING (file_path)
