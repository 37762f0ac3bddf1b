SELECT category, CASE WHEN change_pct > 0 THEN 'rise' ELSE 'fall' END AS direction,
       CAST(row_number() OVER (PARTITION BY category, direction ORDER BY abs(change_pct) DESC, product_id) AS INTEGER)
           AS place,
       product_id, price_prev, price_latest, change_pct
FROM (${two_newest_prices: prices}) JOIN (${stg_products}) USING (product_id)
WHERE change_pct <> 0
QUALIFY place <= 10
