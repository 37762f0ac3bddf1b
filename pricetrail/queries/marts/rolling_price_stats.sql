SELECT product_id, history_date, ${mean_money: avg_price; OVER week} AS avg_7d,
       min(min_price) OVER month AS low_30d, max(max_price) OVER month AS high_30d,
       CAST(count(avg_price) OVER month AS INTEGER) AS days_30d, stddev_samp(avg_price) OVER month AS stddev_30d
FROM price_history
WINDOW week AS (PARTITION BY product_id ORDER BY history_date RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY product_id ORDER BY history_date RANGE INTERVAL 29 DAYS PRECEDING)
