SELECT owner_no AS client_no, count(DISTINCT product) AS products,
    max(product = 'EDW')::INT AS owns_edw,
    max(product = 'TMA')::INT AS owns_tma,
    max(product = 'TMB')::INT AS owns_tmb,
    max(product = 'WHL')::INT AS owns_whl,
    max(product = 'UFA')::INT AS owns_ufa,
    max(product = 'UFB')::INT AS owns_ufb,
    max(product = 'ANU')::INT AS owns_anu,
    max(product = 'PEN')::INT AS owns_pen,
    max(product = 'CHP')::INT AS owns_chp,
    max(product = 'CRI')::INT AS owns_cri,
    max(product = 'MTG')::INT AS owns_mtg,
    max(product = 'GRP')::INT AS owns_grp
FROM policy_headers
WHERE business = 'life' AND valid_flag = '1' AND owner_no IS NOT NULL AND product IS NOT NULL
GROUP BY owner_no
