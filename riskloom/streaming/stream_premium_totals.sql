SELECT policy_no, count(*) AS receipts, coalesce(sum(amount), 0)::DOUBLE AS premium,
    max(REAL_DATE(effective_date)) AS last_paid
FROM $receipts WHERE policy_no IS NOT NULL GROUP BY policy_no
