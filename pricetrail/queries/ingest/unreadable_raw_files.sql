SELECT file_path AS raw_file, landed_at FROM (${batch_documents}) WHERE document IS NULL
