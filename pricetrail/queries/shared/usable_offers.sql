SELECT * REPLACE (coalesce(currency, 'RUB') AS currency, coalesce(availability, true) AS availability)
FROM $1
WHERE external_id <> '' AND name <> '' AND source <> '' AND ${to_money: price} IS NOT NULL
