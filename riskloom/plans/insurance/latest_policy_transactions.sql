SELECT policy_no, tran_no, row_no, valid_flag, status FROM policy_headers
QUALIFY rank() OVER (PARTITION BY policy_no ORDER BY tran_no DESC NULLS LAST) = 1
