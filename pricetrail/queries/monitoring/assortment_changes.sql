WITH sightings AS (
    SELECT source, list(DISTINCT CAST(date_trunc('week', ${utc_date: collected_at}) AS DATE)) AS weeks
    FROM prices JOIN (${stg_products}) USING (product_id) GROUP BY product_id, source
), calendar AS (
    SELECT source, CAST(unnest(generate_series(
        min(list_min(weeks)), (SELECT max(list_max(weeks)) FROM sightings), INTERVAL 7 DAY
    )) AS DATE) AS week_start
    FROM sightings GROUP BY source
)
SELECT source, week_start, count(*) FILTER (week_start IN weeks) AS seen,
       count(*) FILTER (week_start = list_min(weeks)) AS first_seen,
       count(*) FILTER (week_start IN weeks AND week_start > list_min(weeks) AND week_start - 7 NOT IN weeks) AS returned,
       count(*) FILTER (week_start - 7 IN weeks AND week_start NOT IN weeks) AS vanished
FROM calendar JOIN sightings USING (source)
GROUP BY source, week_start
