WITH trended AS (
    SELECT market_id, month_start, price, month(month_start) AS season,
        if(obs > 6 AND obs <= count(*) OVER (PARTITION BY market_id) - 6,
            (avg(price) OVER (market ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                + avg(price) OVER (market ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2,
            NULL) AS trend
    FROM $monthly_price_series
    WINDOW market AS (PARTITION BY market_id ORDER BY obs)
    QUALIFY count(*) OVER (PARTITION BY market_id) >= 24
), seasons AS (
    SELECT market_id, season,
        avg(price - trend) - avg(avg(price - trend)) OVER (PARTITION BY market_id) AS seasonal
    FROM trended GROUP BY market_id, season
)
SELECT market_id, month_start, price, trend, seasonal, price - trend - seasonal AS residual
FROM trended JOIN seasons USING (market_id, season)
