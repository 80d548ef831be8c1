SELECT *, quarter(REAL_DATE(start_date)) AS quarter FROM policy_headers WHERE valid_flag = '1'
