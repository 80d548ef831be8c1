WITH due AS (
    FROM $payment_defaults
), billing AS (
    SELECT client_no, count(DISTINCT product) AS products, count(DISTINCT policy_no) AS policies,
        count(*) AS payments, sum(defaulted)::BIGINT AS defaults,
        sum(recent_default)::BIGINT AS recent_defaults, sum(defaulted) / count(*) AS default_rate
    FROM due GROUP BY client_no
), history AS (
    SELECT held.client_no,
        count(*) FILTER (k.status = 'AL') AS approved_claims,
        count(*) FILTER (k.status IN ('BT', 'CL')) AS cancelled_claims,
        if(DATE '2024-06-30' - max(REAL_DATE(start_date)) <= 1000, 1, 0) AS recent_purchase,
        (2024 - year(min(REAL_DATE(start_date))))::INT AS years_on_file
    FROM (SELECT DISTINCT client_no, policy_no FROM due) held
    JOIN $current_policies USING (policy_no)
    LEFT JOIN (FROM claim_records WHERE valid_flag = '1' AND claim_kind = 'benefit') k
        USING (policy_no)
    GROUP BY held.client_no
), scored AS (
    SELECT billing.*, approved_claims, cancelled_claims,
        round(5 * products + 4 * policies + 3 * approved_claims - 3 * cancelled_claims
            - 3 * default_rate, 9) AS score,
        recent_purchase, years_on_file, trunc(years_on_file / policies)::INT AS purchase_frequency
    FROM billing JOIN history USING (client_no)
)
SELECT *, 100 * percent_rank() OVER (ORDER BY score) AS percentile_rank FROM scored
