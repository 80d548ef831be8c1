WITH policies AS (
    SELECT policy_no, owner_no AS client_no, status FROM policy_headers
    WHERE business = 'life' AND valid_flag = '1'
    QUALIFY row_number() OVER (
        PARTITION BY policy_no ORDER BY tran_no DESC NULLS LAST, row_no DESC) = 1
), quarters AS (
    SELECT owner_no AS client_no,
        count(DISTINCT policy_no) FILTER (quarter = 1) AS q1_buy,
        count(DISTINCT policy_no) FILTER (quarter = 2) AS q2_buy,
        count(DISTINCT policy_no) FILTER (quarter = 3) AS q3_buy,
        count(DISTINCT policy_no) FILTER (quarter = 4) AS q4_buy
    FROM $policy_starts WHERE business = 'life' GROUP BY owner_no
)
SELECT policies.*, if(status = 'LA', 1, 0) AS lapsed,
    sex, marital, profession, age_band, smoker, bmi_band, q1_buy, q2_buy, q3_buy, q4_buy
FROM policies JOIN $life_profiles USING (client_no) JOIN quarters USING (client_no)
