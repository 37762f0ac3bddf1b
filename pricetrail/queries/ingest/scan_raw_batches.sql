WITH records AS (
    SELECT file_path, document ->> 'collected_at' AS written_time,
           unnest(document -> '$.records[*]') AS record,
           generate_subscripts(document -> '$.records[*]', 1) AS position
    FROM (${batch_documents})
)
SELECT file_path AS raw_file, CAST(position - 1 AS INTEGER) AS record_index,
       TRY_CAST(written_time || CASE WHEN regexp_matches(written_time, 'T.*[Z+-]') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
           AS collected_at,
       record ->> 'external_id' AS external_id, record ->> 'name' AS name, record ->> 'category' AS category,
       record ->> 'brand' AS brand, record ->> 'source' AS source,
       CASE WHEN json_type(record, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(record ->> 'price' AS DOUBLE) END AS price,
       record ->> 'currency' AS currency,
       CASE WHEN json_type(record, 'availability') = 'BOOLEAN'
            THEN CAST(record ->> 'availability' AS BOOLEAN) END AS availability,
       record ->> 'url' AS url
FROM records
