WITH traced AS (
    SELECT CASE WHEN json_type(payload, 'raw_file') = 'VARCHAR' THEN payload ->> 'raw_file' ELSE '' END AS raw_file,
           count(*) AS observations, count(DISTINCT product_id) AS products,
           min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
    FROM (SELECT *, TRY_CAST(raw_payload AS JSON) AS payload FROM prices)
    GROUP BY 1
)
SELECT traced.*, logged_count, observations - logged_count AS surplus
FROM traced LEFT JOIN (${logged_counts}) ON file_path = raw_file
