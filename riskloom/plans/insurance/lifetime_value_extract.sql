WITH owned AS (
    SELECT policy_no, owner_no AS client_no, status, REAL_DATE(start_date) AS started
    FROM $current_policies
), standing AS (
    SELECT client_no, DATE '2024-06-30' - min(started) AS days,
        min(if(status = 'IF', 0, 1)) AS churned
    FROM owned GROUP BY client_no HAVING count(started) > 0
), payments AS (
    SELECT client_no, sum(amount) AS paid FROM owned JOIN $receipts USING (policy_no) GROUP BY ALL
), lives AS (
    SELECT client_no, min(entry_age) AS age
    FROM owned JOIN insured_lives USING (policy_no, client_no)
    WHERE valid_flag = '1' AND life_no = '01' GROUP BY ALL
), investors AS (
    SELECT client_no FROM owned JOIN $distinct_postings USING (policy_no) WHERE sub_code = 'UN'
), provinces AS (
    SELECT upper(trim(item, ' ')) AS name, first(place ORDER BY entry_no) AS place
    FROM lookups WHERE list_name = 'province' AND lang = 'E' GROUP BY ALL
)
SELECT client_no, sex, marital, coalesce(nullif(occupation, ''), 'ANYS') AS occupation,
    CASE WHEN age >= 61 THEN 'retired group' WHEN age >= 51 THEN 'old age'
        WHEN age >= 21 THEN 'working age group' WHEN age >= 0 THEN 'young age' END AS age_band,
    CASE WHEN paid >= 0 AND paid <= 100000 THEN 'low value'
        WHEN paid > 1000000 THEN 'high value' ELSE 'medium value' END AS paid_band,
    if(client_no IN (FROM investors), 1, 0) AS market_based,
    churned, if(days < 0, 10, days)::INT AS elapsed_days, place.latitude, place.longitude
FROM $current_clients
JOIN standing USING (client_no)
JOIN payments USING (client_no)
JOIN lives USING (client_no)
LEFT JOIN provinces ON name = upper(trim(province, ' '))
WHERE death_date = 99999999
