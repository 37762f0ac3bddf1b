SELECT 'dashboard_filters' AS panel, count(*) AS row_count FROM (${facet_values})
UNION ALL SELECT 'dashboard_current_prices', count(*) FROM (${latest_prices})
UNION ALL SELECT 'dashboard_series', count(*) FROM price_history JOIN products USING (product_id)
UNION ALL SELECT 'dashboard_movers', count(*) FROM (${price_change_leaders})
UNION ALL SELECT 'dashboard_category_means', count(*) FROM (${category_avg_prices})
UNION ALL SELECT 'dashboard_forecasts', count(*) FROM (${forecast_prices}) SEMI JOIN products USING (product_id)
