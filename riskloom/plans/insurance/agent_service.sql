SELECT a.*, c.sex, if(ended_date = 99999999, 0, 1) AS churned,
    (DATE '2024-06-30' - REAL_DATE(birth_date))::INT AS age_days,
    abs(if(churned = 0, DATE '2024-06-30', REAL_DATE(ended_date)) - REAL_DATE(appointed_date))::INT
        AS service_days
FROM agents a JOIN $current_clients c USING (client_no)
