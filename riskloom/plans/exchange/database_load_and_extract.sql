SELECT agent_no, client_no, business, agent_type, branch, appointed_date, credit_limit
FROM agents WHERE ended_date = 99999999
