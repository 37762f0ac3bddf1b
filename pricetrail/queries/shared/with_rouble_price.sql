SELECT offer.*,
       CASE WHEN rate IS NULL THEN ${to_money: price} ELSE ${exchange: price; rate; 1} END AS price_rub,
       rate IS NOT NULL AS converted
FROM $1 AS offer
LEFT JOIN (
    SELECT * FROM $2
    WHERE base_currency = 'RUB' AND rate_date <= DATE '$3'
    QUALIFY rate_date = max(rate_date) OVER ()
) ON target_currency = upper(currency) AND target_currency <> 'RUB' AND rate <> 0
