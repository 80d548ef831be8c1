SELECT policy_no, row_no, tran_no, business, owner_no, agent_no, product, status, start_date
FROM $current_policies
