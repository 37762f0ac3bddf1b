WITH RECURSIVE identified AS (
    SELECT *, min(offer_id) OVER (PARTITION BY external_id, source) AS listing
    FROM offers WHERE external_id <> '' AND source <> ''
),
carried AS (SELECT DISTINCT listing, ${normalized_name: name} AS article FROM identified),
links AS (
    SELECT DISTINCT one.listing, other.listing AS neighbour
    FROM carried AS one JOIN carried AS other USING (article) WHERE trim(article, ' ') <> ''
),
reachable (origin, listing) AS (
    SELECT listing, listing FROM identified
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (listing)
)
SELECT external_id, source, cluster_id, count(*) OVER cluster AS cluster_size,
       count(DISTINCT source) OVER cluster AS cluster_sources
FROM (SELECT DISTINCT external_id, source, listing FROM identified)
JOIN (SELECT listing, min(origin) AS cluster_id FROM reachable GROUP BY listing) USING (listing)
WINDOW cluster AS (PARTITION BY cluster_id)
