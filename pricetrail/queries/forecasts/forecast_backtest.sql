WITH replayed AS (
    SELECT *, CAST(history_date - cutoff AS INTEGER) AS days_ahead
    FROM (SELECT *, unnest([DATE '2024-01-21', DATE '2024-01-28', DATE '2024-02-04']) AS cutoff FROM price_history)
    WHERE avg_price IS NOT NULL
),
lines AS (
    SELECT product_id, cutoff, regr_intercept(avg_price, days_ahead) AS intercept,
           regr_slope(avg_price, days_ahead) AS slope, arg_max(avg_price, history_date) AS last_price
    FROM replayed WHERE days_ahead <= 0 GROUP BY product_id, cutoff HAVING count(*) >= 3
)
SELECT cutoff, days_ahead, count(*) AS cases, avg(abs(avg_price - intercept - slope * days_ahead)) AS line_mae,
       CAST(avg(abs(avg_price - last_price)) AS DOUBLE) AS naive_mae
FROM replayed JOIN lines USING (product_id, cutoff)
WHERE days_ahead BETWEEN 1 AND 7
GROUP BY cutoff, days_ahead
