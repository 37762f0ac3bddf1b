WITH quotes AS (${scan_fx_snapshots}),
chosen AS (
    SELECT ${run_start: fetched_at} AS run_start, response_id, base_currency
    FROM quotes JOIN fx_responses USING (response_id)
    WHERE base_currency IN ('RUB', 'EUR')
    QUALIFY row_number() OVER (
        PARTITION BY run_start ORDER BY base_currency = 'RUB' DESC, fetched_at DESC, response_id DESC) = 1
),
priced AS (
    SELECT DISTINCT offer_id, price, upper(coalesce(currency, 'RUB')) AS currency,
           ${run_start: collected_at} AS run_start
    FROM offers WHERE collected_at IS NOT NULL AND ${to_money: price} IS NOT NULL
)
SELECT offer_id, chosen.response_id, coalesce(chosen.base_currency, 'none') AS rate_basis,
       CASE WHEN currency <> 'RUB' AND own.rate <> 0 AND rouble.rate <> 0
            THEN ${exchange: price; own.rate; rouble.rate} ELSE ${to_money: price} END AS price_rub
FROM priced
LEFT JOIN chosen USING (run_start)
LEFT JOIN quotes AS own ON own.response_id = chosen.response_id AND own.target_currency = currency
LEFT JOIN quotes AS rouble ON rouble.response_id = chosen.response_id AND rouble.target_currency = 'RUB'
