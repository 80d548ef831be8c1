SELECT unnest(['csv_header', 'csv_plain', 'json']) AS file_format, row_no, policy_no, status,
    REAL_DATE(claim_records.claim_date) AS claim_date, amount, note
FROM claim_records
