SELECT DISTINCT offer_id, collected_at, external_id, name, category, brand, source, price,
       coalesce(currency, 'RUB') AS currency, coalesce(availability, true) AS availability, url,
       CASE WHEN coalesce(external_id, '') = '' THEN 'no_id'
            WHEN coalesce(name, '') = '' THEN 'no_name'
            WHEN coalesce(source, '') = '' THEN 'no_source'
            WHEN ${to_money: price} IS NULL THEN 'bad_price' END AS reject_reason
FROM offers
