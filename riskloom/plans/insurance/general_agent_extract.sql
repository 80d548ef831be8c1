WITH books AS (
    SELECT agent_no, count(DISTINCT policy_no) AS policies
    FROM policy_headers WHERE business = 'general' GROUP BY agent_no
), booked AS (
    SELECT agent_no, count(DISTINCT claim_no) AS claims, abs(sum(amount)) AS paid
    FROM claim_records WHERE claim_kind = 'general' GROUP BY agent_no
), commissions AS (
    SELECT agent_no, sum(amount) AS earned FROM $distinct_postings
    WHERE business = 'general' AND sub_code = 'GC' GROUP BY agent_no
)
SELECT agent_no, churned, agent_type, branch, reporting_level, territory, sales_channel, sex,
    age_days, service_days, coalesce(credit_limit, 0)::DOUBLE AS credit_limit,
    coalesce(policies, 0) AS policies, coalesce(claims, 0) AS claims,
    coalesce(paid, 0)::DOUBLE AS claims_paid, coalesce(earned, 0)::DOUBLE AS commission
FROM $agent_service
LEFT JOIN books USING (agent_no)
LEFT JOIN booked USING (agent_no)
LEFT JOIN commissions USING (agent_no)
WHERE business = 'general'
