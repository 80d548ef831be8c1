WITH cells AS (
    SELECT *, min(x) OVER (PARTITION BY column_name) AS low,
        max(x) OVER (PARTITION BY column_name) - low AS span
    FROM (
        SELECT lapsed,
            COLUMNS(['age', 'renewal_count', 'risk_count', 'sum_insured', 'risk_premium', 'claims'])::DOUBLE
        FROM $general_lapse_extract)
    UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (lapsed))))
), binned AS (
    SELECT *, if(span = 0, 0, least(floor((x - low) * 10 / span), 9))::INT AS bin_no FROM cells
)
SELECT column_name, bin_no, low + span * bin_no / 10 AS bin_start,
    low + span * (bin_no + 1) / 10 AS bin_end, lapsed, count(*) AS occurrences
FROM binned GROUP BY ALL
