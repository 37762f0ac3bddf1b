SELECT file_path, landed_at, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS document
FROM raw_batches
WHERE ends_with(file_path, '.json')
