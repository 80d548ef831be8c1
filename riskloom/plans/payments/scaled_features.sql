WITH columns AS (
    SELECT feature, avg(x) AS mean, min(x) AS low, median(x) AS middle,
        [stddev_pop(x), max(x) - min(x), quantile_cont(x, 0.75) - quantile_cont(x, 0.25),
            max(abs(x))].list_transform(lambda d: if(d = 0, 1, d)) AS divisors
    FROM $payment_cells GROUP BY feature
)
SELECT payment_id, feature, (x - mean) / divisors[1] AS standard, (x - low) / divisors[2] AS min_max,
    (x - middle) / divisors[3] AS robust, x / divisors[4] AS max_abs,
    x / coalesce(nullif(sqrt(sum(x * x) OVER (PARTITION BY payment_id)), 0), 1) AS unit_row
FROM $payment_cells JOIN columns USING (feature)
