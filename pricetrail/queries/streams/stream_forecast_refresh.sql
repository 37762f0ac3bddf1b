SELECT product_id, points, first_date + last_t AS last_date, intercept + slope * (last_t + 1) AS price_in_1_day,
       intercept + slope * (last_t + 7) AS price_in_7_days
FROM (${fit_price_trend})
