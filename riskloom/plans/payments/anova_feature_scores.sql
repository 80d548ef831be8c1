WITH cells AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall,
        avg(x) OVER (PARTITION BY feature, is_fraud) AS own
    FROM $payment_cells WHERE number IS NOT NULL AND is_fraud IN (0, 1)
), scores AS (
    SELECT feature, number,
        if(count(DISTINCT is_fraud) = 2,
            sum((own - overall) ^ 2) / (nullif(sum((x - own) ^ 2), 0) / (count(*) - 2)),
            NULL) AS f_score
    FROM cells GROUP BY ALL
)
SELECT feature, f_score,
    row_number() OVER (ORDER BY f_score DESC NULLS LAST, number)::INT AS position,
    position <= 4 AS selected
FROM scores
