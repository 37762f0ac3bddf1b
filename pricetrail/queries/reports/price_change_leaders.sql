SELECT * FROM (${ranked_price_changes}) WHERE place <= 10 ORDER BY place
