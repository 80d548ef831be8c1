SELECT *, 1 / sqrt(count(*) OVER (PARTITION BY business, client_no)) AS x
FROM (
    SELECT DISTINCT business, owner_no AS client_no, product FROM policy_headers
    WHERE valid_flag = '1' AND business IS NOT NULL AND owner_no IS NOT NULL AND product IS NOT NULL)
