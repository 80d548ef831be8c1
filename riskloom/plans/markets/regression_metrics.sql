SELECT coalesce(province, 'Unknown') AS province, count(*) AS n,
    avg(abs(miss)) AS mae, avg(miss ^ 2) AS mse, sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(price_mod), 0) AS r2,
    if(n > 3, 1 - (1 - r2) * (n - 1) / (n - 3), NULL) AS adjusted_r2
FROM (SELECT DISTINCT *, price_mod - (price_min + price_max) / 2 AS miss FROM market_prices)
WHERE price_min > 0 AND price_max > 0 AND price_mod > 0
GROUP BY 1
