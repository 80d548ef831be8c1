WITH last_claims AS (
    SELECT policy_no, if(valid_flag = '1', REAL_DATE(claim_date), NULL) AS last_claim_date
    FROM claim_records WHERE claim_kind = 'general'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY policy_no)
)
SELECT policy_no, REAL_DATE(status_date) AS lapse_date, last_claim_date,
    abs(lapse_date - REAL_DATE(start_date))::INT AS days_from_start,
    abs(lapse_date - REAL_DATE(expiry_date))::INT AS days_from_expiry,
    abs(lapse_date - REAL_DATE(next_bill_date))::INT AS days_from_next_bill,
    if(last_claim_date IS NULL, 0, abs(lapse_date - last_claim_date))::INT AS days_from_claim
FROM $open_general_policies LEFT JOIN last_claims USING (policy_no)
WHERE status = 'LA'
