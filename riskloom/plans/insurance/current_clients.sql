SELECT * FROM client_master WHERE valid_flag = '1'
QUALIFY row_no = max(row_no) OVER (PARTITION BY client_no)
