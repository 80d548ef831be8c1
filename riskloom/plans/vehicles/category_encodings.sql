WITH cells AS (
    SELECT listing_id, column_name, level
    FROM vehicle_listings UNPIVOT INCLUDE NULLS (level FOR column_name IN (body_type, fuel, maker))
), coded AS (
    SELECT *, count(DISTINCT level) OVER (PARTITION BY column_name) AS k,
        if(level IS NULL, 0, dense_rank() OVER (PARTITION BY column_name ORDER BY level)) AS i
    FROM cells
)
SELECT listing_id, column_name, (i - 1)::INT AS code,
    [(i = j)::INT FOR j IN range(1, k + 1)] AS one_hot,
    one_hot[2:] AS dummies,
    [((i >> place) & 1)::INT FOR place IN range(ceil(log2(k + 1))::INT - 1, -1, -1)]
        AS binary_digits,
    [CASE WHEN i = 0 THEN 0 WHEN i <= j THEN -(k - j) / k ELSE j / k END FOR j IN range(1, k)]
        AS backward_difference
FROM coded
