WITH points AS (
    SELECT *, history_date - min(history_date) OVER (PARTITION BY product_id) AS t
    FROM price_history WHERE avg_price IS NOT NULL
)
SELECT product_id, count(*) AS points, min(history_date) AS first_date, CAST(max(t) AS INTEGER) AS last_t,
       regr_intercept(avg_price, t) AS intercept, regr_slope(avg_price, t) AS slope,
       CASE WHEN min(avg_price) < max(avg_price) THEN regr_r2(avg_price, t) END AS r_squared
FROM points
GROUP BY product_id
HAVING count(*) >= 3
