WITH sightings AS (
    SELECT external_id, source, collected_at, name, coalesce(category, '') AS category, coalesce(brand, '') AS brand
    FROM offers
    WHERE collected_at IS NOT NULL AND external_id <> '' AND source <> '' AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY external_id, source, collected_at ORDER BY offer_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY external_id, source ORDER BY collected_at)
            - row_number() OVER (PARTITION BY external_id, source, name, category, brand ORDER BY collected_at) AS stretch
    FROM sightings
),
versions AS (
    SELECT external_id, source, name, category, brand, min(collected_at) AS valid_from, count(*) AS sightings
    FROM numbered GROUP BY external_id, source, name, category, brand, stretch
)
SELECT external_id, source, CAST(row_number() OVER by_time AS INTEGER) AS version_no, name, category, brand,
       valid_from, lead(valid_from) OVER by_time AS valid_to, sightings
FROM versions
WINDOW by_time AS (PARTITION BY external_id, source ORDER BY valid_from)
