WITH codes AS (
    SELECT map(list(list_name || ':' || item), list(rtrim(long_desc, ' '))) AS described
    FROM lookups WHERE lang = 'E'
), policies AS (
    FROM $open_general_policies
), risks AS (
    SELECT policy_no, count(*) AS n, sum(risk.sum_insured) AS insured, sum(risk.premium) AS premium
    FROM (SELECT DISTINCT policy_no, unnest(risks) AS risk FROM policies)
    WHERE risk IS NOT NULL GROUP BY policy_no
)
SELECT p.policy_no, p.owner_no, (p.status = 'LA')::INT AS lapsed,
    CASE c.client_type WHEN 'C' THEN 'corporate_client' WHEN 'P' THEN 'personal_client' END
        AS client_type,
    if(REAL_DATE(birth_date) IS NULL, 0, floor((20240630 - birth_date) / 10000))::INT AS age,
    coalesce(described['sex:' || if(c.sex = '', 'U', c.sex)], 'Unknown') AS sex,
    coalesce(described['marital:' || c.marital], 'Unknown') AS marital,
    coalesce(described['occupation:' || c.occupation], 'Unknown') AS occupation,
    coalesce(described['country:' || c.country], 'Unknown') AS country,
    coalesce(described['status:' || p.status], 'Unknown') AS status,
    coalesce(described['product:' || p.product], 'Unknown') AS product,
    coalesce(described['renewal_type:' || p.renewal_type], 'Unknown') AS renewal_type,
    coalesce(described['pay_plan:' || p.pay_plan], 'Unknown') AS pay_plan,
    coalesce(described['bill_freq:' || p.bill_freq], 'Unknown') AS bill_freq,
    coalesce(described['bill_channel:' || p.bill_channel], 'Unknown') AS bill_channel,
    coalesce(described['territory:' || p.territory], 'Unknown') AS territory,
    coalesce(described['major_class:' || p.major_class], 'Unknown') AS major_class,
    coalesce(described['sales_channel:' || p.sales_channel], 'Unknown') AS sales_channel,
    coalesce(nullif(c.postcode, ''), 'Unknown') AS postcode,
    if(p.major_class = 'VEH', 'motor', 'non-motor') AS classification,
    coalesce(p.renewal_count, 0) AS renewal_count,
    coalesce(r.n, 0)::INT AS risk_count,
    coalesce(r.insured, 0)::DOUBLE AS sum_insured,
    coalesce(r.premium, 0)::DOUBLE AS risk_premium,
    (SELECT count(DISTINCT claim_no) FROM claim_records k
     WHERE k.policy_no = p.policy_no AND claim_kind = 'general') AS claims
FROM codes, policies p
JOIN $current_clients c ON c.client_no = p.owner_no
LEFT JOIN risks r USING (policy_no)
WHERE c.client_role = 'C' AND c.client_status = 'AC'
