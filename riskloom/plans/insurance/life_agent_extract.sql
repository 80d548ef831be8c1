WITH books AS (
    SELECT sold.agent_no, count(DISTINCT policy_no) AS policies,
        count(DISTINCT policy_no) FILTER (claim_kind = 'death') AS claims,
        sum(amount) FILTER (claim_kind = 'death') AS deaths,
        sum(amount) FILTER (claim_kind = 'benefit') AS benefits
    FROM (SELECT DISTINCT agent_no, policy_no FROM policy_headers WHERE business = 'life') sold
    LEFT JOIN claim_records USING (policy_no)
    GROUP BY sold.agent_no
), commissions AS (
    SELECT agent_no, sum(amount) AS earned FROM $distinct_postings
    WHERE business = 'life' AND sub_code = 'LA' AND sub_type IN ('IC', 'RC', 'SG') GROUP BY agent_no
)
SELECT agent_no, churned, commission_class, pay_method, pay_freq, agent_type, branch,
    reporting_level, sex, age_days, service_days,
    coalesce(policies, 0) AS policies, coalesce(claims, 0) AS claims,
    coalesce(deaths, 0)::DOUBLE AS claim_amount, coalesce(benefits, 0)::DOUBLE AS payment_amount,
    coalesce(earned, 0)::DOUBLE AS commission
FROM $agent_service LEFT JOIN books USING (agent_no) LEFT JOIN commissions USING (agent_no)
WHERE business = 'life'
