WITH cells AS (
    FROM $payment_cells WHERE number <= 21 AND number NOT IN (8, 13, 15, 20)
), training AS (
    FROM cells WHERE payment_id % 5 <> 0 AND is_fraud IN (0, 1)
), normals AS (
    SELECT feature, is_fraud AS class, avg(x) AS mean,
        var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) v FROM training GROUP BY feature))
            AS spread
    FROM training GROUP BY feature, is_fraud
), odds AS (
    SELECT payment_id, is_fraud,
        (SELECT ln(nullif(sum(is_fraud), 0) / nullif(sum(1 - is_fraud), 0)) FROM training)
            + sum((1 - 2 * class) * (ln(spread) + (x - mean) ^ 2 / spread) / 2) AS log_odds
    FROM cells LEFT JOIN normals USING (feature) GROUP BY payment_id, is_fraud
)
SELECT payment_id, is_fraud, payment_id % 5 = 0 AS is_test, log_odds,
    1 / (1 + exp(-log_odds)) AS p_fraud, (log_odds > 0)::INT AS predicted
FROM odds
