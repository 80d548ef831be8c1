WITH cells AS (
    SELECT listing_id, maker, measure, if(x > 0, x, NULL) AS x
    FROM vehicle_listings UNPIVOT INCLUDE NULLS (
        x FOR measure IN (wheelbase, width, curb_weight, engine_size, horsepower, fuel_economy))
), modes AS (
    SELECT measure, first(x ORDER BY n DESC, x) AS commonest
    FROM (SELECT measure, x, count(*) AS n FROM cells WHERE x IS NOT NULL GROUP BY ALL)
    GROUP BY measure
)
SELECT listing_id, measure, x IS NULL AS was_missing,
    coalesce(x, avg(x) OVER (PARTITION BY measure)) AS by_mean,
    coalesce(x, median(x) OVER (PARTITION BY measure)) AS by_median,
    coalesce(x, commonest) AS by_mode,
    coalesce(x, if(maker IS NULL, NULL, median(x) OVER (PARTITION BY measure, maker)))
        AS by_maker_median
FROM cells LEFT JOIN modes USING (measure)
