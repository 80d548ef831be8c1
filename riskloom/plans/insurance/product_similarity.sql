WITH scaled AS (
    SELECT *, x / sqrt(sum(x * x) OVER (PARTITION BY business, product)) AS unit
    FROM $ownership_vectors
)
SELECT business, a.product, b.product AS other_product, sum(a.unit * b.unit) AS similarity
FROM scaled a JOIN scaled b USING (business, client_no)
GROUP BY ALL
