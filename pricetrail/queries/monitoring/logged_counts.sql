SELECT file_path, max(records_count) AS logged_count FROM raw_ingestion_log WHERE status = 'success' GROUP BY file_path
