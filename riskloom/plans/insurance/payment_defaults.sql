WITH due AS (
    SELECT i.*, p.owner_no, p.product,
        date_diff('month', REAL_DATE(i.from_date), DATE '2024-06-30')::INT AS months_since,
        NOT EXISTS (
            FROM $receipts r WHERE r.policy_no = i.policy_no
                AND i.from_date <= r.effective_date AND r.effective_date < i.to_date) AS unpaid
    FROM instalments i JOIN $current_policies p USING (policy_no)
    WHERE i.valid_flag = '1' AND REAL_DATE(i.from_date) < DATE '2024-06-30'
        AND p.owner_no IN (SELECT client_no FROM $current_clients)
)
SELECT row_no, owner_no AS client_no, policy_no, product, bill_freq,
    REAL_DATE(due.from_date) AS from_date, REAL_DATE(due.to_date) AS to_date,
    unpaid::INT AS defaulted, months_since,
    CASE bill_freq WHEN '12' THEN unpaid AND months_since <= 2
        WHEN '26' THEN unpaid AND months_since <= 6
        WHEN '01' THEN unpaid AND months_since <= 12 END::INT AS recent_default
FROM due
