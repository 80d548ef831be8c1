WITH owned AS (
    SELECT policy_no, owner_no FROM $current_policies
), paid_in AS (
    SELECT owner_no, coalesce(sum(amount), 0) AS received
    FROM owned JOIN $receipts USING (policy_no) GROUP BY ALL
), paid_out AS (
    SELECT owner_no, sum(amount) AS benefits
    FROM owned JOIN claim_records USING (policy_no) WHERE claim_kind = 'benefit' GROUP BY ALL
)
SELECT client_no, received::DOUBLE AS premium, coalesce(benefits, 0)::DOUBLE AS claims_paid,
    (received - coalesce(benefits, 0))::DOUBLE AS net_profit
FROM paid_in LEFT JOIN paid_out USING (owner_no) JOIN $current_clients ON client_no = owner_no
WHERE client_type = 'P' AND client_role = 'C'
