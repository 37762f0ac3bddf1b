SELECT product_id, t, first_date + t AS forecast_date, intercept + slope * t AS predicted_price
FROM (SELECT *, CAST(last_t + unnest(range(1, 8)) AS INTEGER) AS t FROM (${fit_price_trend}))
