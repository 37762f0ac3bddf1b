WITH supplied AS (
    SELECT * FROM (${scan_fx_snapshots}) JOIN fx_responses USING (response_id)
    WHERE target_currency IN ('USD', 'EUR', 'RUB') AND target_currency <> base_currency
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, target_currency, rate_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT base_currency, target_currency, rate_date, coalesce(supplied.rate, stored.rate) AS rate,
       CASE WHEN supplied.rate IS NULL THEN 'kept' WHEN stored.rate IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM currency_rates AS stored FULL JOIN supplied USING (base_currency, target_currency, rate_date)
