WITH months AS (
    SELECT market_id, try_strptime(trim(report_month, ' '), '%B-%Y')::DATE AS month_start,
        avg(price_mod) AS price, ln(price) AS log_price
    FROM (SELECT DISTINCT * FROM market_prices)
    WHERE price_mod > 0 AND regexp_full_match(report_month, ' *[A-Za-z]+-[0-9]{4} *')
    GROUP BY market_id, month_start HAVING month_start IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY month_start)::INT AS obs
    FROM months
)
SELECT market_id, month_start, obs, price,
    if(obs >= 12, avg(price) OVER last_year, NULL) AS rolling_mean,
    if(obs >= 12, stddev_samp(price) OVER last_year, NULL) AS rolling_std,
    log_price,
    log_price - lag(log_price) OVER (PARTITION BY market_id ORDER BY obs) AS log_diff,
    if(obs >= 12, log_price - avg(log_price) OVER last_year, NULL) AS minus_rolling,
    log_price - (
        SELECT weighted_avg(past.log_price, 0.5 ^ ((now.obs - past.obs) / 12))
        FROM numbered past WHERE past.market_id = now.market_id AND past.obs <= now.obs
    ) AS minus_ewm
FROM numbered now
WINDOW last_year AS (PARTITION BY market_id ORDER BY obs ROWS 11 PRECEDING)
