SELECT column_name, count(x) AS filled, count(DISTINCT x) AS distinct_values, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    CASE WHEN filled < 3 THEN NULL WHEN distinct_values = 1 THEN 0 ELSE skewness(x) END AS skewness,
    distinct_values = 1 AS is_constant
FROM $listing_numbers GROUP BY column_name
