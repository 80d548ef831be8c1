WITH buyers AS (
    SELECT owner_no AS client_no, (count(DISTINCT product) > 1)::INT AS bought_more
    FROM policy_headers WHERE valid_flag = '1' AND business = 'life' AND product IS NOT NULL
    GROUP BY owner_no
), quarters AS (
    SELECT owner_no AS client_no,
        count(DISTINCT policy_no) FILTER (quarter = 1) AS q1_buy,
        count(DISTINCT policy_no) FILTER (quarter = 2) AS q2_buy,
        count(DISTINCT policy_no) FILTER (quarter = 3) AS q3_buy,
        count(DISTINCT policy_no) FILTER (quarter = 4) AS q4_buy
    FROM $policy_starts GROUP BY owner_no
), covers AS (
    SELECT policy_no, unnest(risks).risk_type AS risk_type FROM $current_policies
)
SELECT client_no, bought_more, sex, marital, profession, age_band, smoker, bmi_band,
    q1_buy, q2_buy, q3_buy, q4_buy,
    (SELECT count(DISTINCT risk_type) FROM covers WHERE covers.policy_no = life.policy_no)
        AS coverages,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM $distinct_postings e
     WHERE e.policy_no = life.policy_no AND sub_code = 'LE' AND sub_type IN ('LP', 'SP')
        AND batch_code IN ('B522', 'T679', 'T642')) AS premium_paid
FROM $life_profiles life JOIN buyers USING (client_no) JOIN quarters USING (client_no)
WHERE life.valid_flag = '1'
