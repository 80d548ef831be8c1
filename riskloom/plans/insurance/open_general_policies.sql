SELECT * FROM policy_headers WHERE business = 'general' AND status IN ('IF', 'LA', 'FR', 'SR')
QUALIFY row_no = max(row_no) OVER (PARTITION BY policy_no)
