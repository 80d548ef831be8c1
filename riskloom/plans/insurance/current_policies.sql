SELECT * FROM policy_headers WHERE valid_flag = '1'
QUALIFY row_no = max(row_no) OVER (PARTITION BY policy_no)
