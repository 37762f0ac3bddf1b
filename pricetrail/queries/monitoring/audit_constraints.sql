WITH offer_rules AS (
    SELECT count(*) AS checked,
           count(*) FILTER (name IS NULL) AS name_null,
           count(*) FILTER (source IS NULL) AS source_null,
           count(*) FILTER (price IS NULL) AS price_null,
           count(*) FILTER (length(name) > 512) AS name_length,
           count(*) FILTER (length(external_id) > 128) AS external_id_length,
           count(*) FILTER (length(category) > 128) AS category_length,
           count(*) FILTER (length(brand) > 128) AS brand_length,
           count(*) FILTER (length(source) > 64) AS source_length,
           count(*) FILTER (length(currency) > 8) AS currency_length,
           count(*) FILTER (price IS NOT NULL AND ${to_money: price} IS NULL) AS price_range
    FROM offers
)
SELECT rule_name, checked, violations
FROM (UNPIVOT offer_rules ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule_name VALUE violations)
UNION ALL SELECT 'listing_unique', count(*), count(*) FILTER (alike > 1 AND external_id IS NOT NULL)
    FROM (SELECT *, count(*) OVER (PARTITION BY external_id, source) AS alike FROM products)
UNION ALL SELECT 'observation_unique', count(*), count(*) FILTER (alike > 1)
    FROM (SELECT count(*) OVER (PARTITION BY product_id, collected_at) AS alike FROM prices)
UNION ALL SELECT 'history_unique', count(*), count(*) FILTER (alike > 1)
    FROM (SELECT count(*) OVER (PARTITION BY product_id, history_date) AS alike FROM price_history)
UNION ALL SELECT 'rate_unique', count(*), count(*) FILTER (alike > 1)
    FROM (SELECT count(*) OVER (PARTITION BY base_currency, target_currency, rate_date) AS alike FROM currency_rates)
UNION ALL SELECT 'price_orphan', count(*), count(*) FILTER (source IS NULL)
    FROM prices LEFT JOIN products USING (product_id)
UNION ALL SELECT 'history_orphan', count(*), count(*) FILTER (source IS NULL)
    FROM price_history LEFT JOIN products USING (product_id)
