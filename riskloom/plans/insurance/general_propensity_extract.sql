WITH buyers AS (
    SELECT owner_no AS client_no, (count(DISTINCT product) > 1)::INT AS bought_more
    FROM policy_headers WHERE valid_flag = '1' AND business = 'general' AND product IS NOT NULL
    GROUP BY owner_no
), quarters AS (
    SELECT owner_no AS client_no,
        count(DISTINCT policy_no) FILTER (quarter = 1) AS q1_buy,
        count(DISTINCT policy_no) FILTER (quarter = 2) AS q2_buy,
        count(DISTINCT policy_no) FILTER (quarter = 3) AS q3_buy,
        count(DISTINCT policy_no) FILTER (quarter = 4) AS q4_buy
    FROM $policy_starts WHERE business = 'general' GROUP BY owner_no
), clients AS (
    SELECT *, 2024 - year(REAL_DATE(birth_date)) AS age FROM $current_clients
)
SELECT client_no, bought_more,
    if(sex = 'F', 1, 0) AS female, if(sex = 'M', 1, 0) AS male, 1 - female - male AS sex_unknown,
    if(marital = 'M', 1, 0) AS married, if(marital = 'D', 1, 0) AS divorced,
    if(marital = 'S', 1, 0) AS single, if(marital = 'W', 1, 0) AS widowed,
    1 - married - divorced - single - widowed AS marital_unknown,
    if(age BETWEEN 0 AND 14, 1, 0) AS child, if(age BETWEEN 15 AND 24, 1, 0) AS youth,
    if(age BETWEEN 25 AND 64, 1, 0) AS adult, if(age >= 65, 1, 0) AS senior,
    q1_buy, q2_buy, q3_buy, q4_buy,
    (SELECT count(DISTINCT claim_no) FROM claim_records k
     WHERE k.client_no = clients.client_no AND k.valid_flag = '1' AND claim_kind = 'general')
        AS claims
FROM clients JOIN buyers USING (client_no) JOIN quarters USING (client_no)
