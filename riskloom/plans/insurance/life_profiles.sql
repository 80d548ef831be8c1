WITH life AS (
    SELECT * FROM insured_lives QUALIFY row_no = max(row_no) OVER (PARTITION BY client_no)
)
SELECT c.client_no, life.policy_no, life.valid_flag,
    if(c.sex IN ('F', 'M'), c.sex, 'unknown') AS sex,
    if(c.marital IN ('M', 'D', 'S'), c.marital, 'unknown') AS marital,
    coalesce(rtrim(l.long_desc, ' '), 'PROF_UNKNOWN') AS profession,
    CASE WHEN entry_age >= 65 THEN 'senior' WHEN entry_age >= 25 THEN 'adult'
        WHEN entry_age >= 15 THEN 'youth' WHEN entry_age >= 0 THEN 'child' END AS age_band,
    if(smoking = 'N' OR smoking IS NULL, 0, 1) AS smoker,
    CASE WHEN bmi >= 30 THEN 'obese' WHEN bmi >= 25 THEN 'over'
        WHEN bmi >= 18.5 THEN 'normal' WHEN bmi > 0 THEN 'under' END AS bmi_band
FROM $current_clients c
JOIN life USING (client_no)
LEFT JOIN lookups l ON l.list_name = 'occupation' AND l.lang = 'E' AND l.item = life.occupation
