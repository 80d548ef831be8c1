WITH amounts AS (
    SELECT DISTINCT entry_no, amount::DOUBLE AS x FROM ledger_entries WHERE amount IS NOT NULL
), figures AS (
    SELECT avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS lowest,
        quantile_cont(x, 0.05) AS p5, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.95) AS p95
    FROM amounts
), fences AS (
    SELECT fence, round(low, 6) AS lower_bound, round(high, 6) AS upper_bound
    FROM figures, LATERAL (VALUES
        ('sigma', mean - 3 * sd, mean + 3 * sd),
        ('iqr', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
        ('wide', p5 - (p95 - p5), p95 + (p95 - p5)),
        ('upper', lowest, q3 + 1.5 * (q3 - q1))) rules(fence, low, high)
), evaluated AS (
    SELECT *, CASE
        WHEN x < lower_bound OR fence = 'upper' AND x = lower_bound THEN 'below'
        WHEN x > upper_bound OR fence = 'upper' AND x = upper_bound THEN 'above'
        ELSE 'kept' END AS side
    FROM fences, amounts
)
SELECT fence, lower_bound, upper_bound, count(*) FILTER (side = 'below') AS below,
    count(*) FILTER (side = 'above') AS above, count(*) FILTER (side = 'kept') AS kept,
    avg(x) FILTER (side = 'kept') AS kept_mean
FROM evaluated GROUP BY ALL
