WITH answers AS (
    SELECT *, TRY_CAST(body AS JSON) AS answer FROM fx_responses WHERE http_status = 200
),
parsed AS (
    SELECT response_id, coalesce(answer ->> 'base', requested_base) AS base_currency,
           ${utc_date: fetched_at} AS rate_date,
           coalesce(json_keys(answer, 'rates'), []) AS codes,
           TRY_CAST(list_transform(json_extract(answer, '$.rates.*'), lambda rate: rate || '') AS DECIMAL(18, 8)[]) AS rates
    FROM answers
    WHERE json_type(answer) = 'OBJECT' AND coalesce(json_type(answer, 'rates'), 'NULL') IN ('OBJECT', 'NULL')
),
usable AS (SELECT * FROM parsed WHERE list_count(rates) = len(codes))
SELECT * FROM (
    SELECT response_id, unnest(codes) AS target_currency, base_currency, rate_date, unnest(rates) AS rate FROM usable
) WHERE target_currency <> base_currency
UNION ALL
SELECT response_id, base_currency, base_currency, rate_date, CAST(1 AS DECIMAL(18, 8)) FROM usable
