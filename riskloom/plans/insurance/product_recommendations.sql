WITH x AS (
    FROM $ownership_vectors
), similarity (business, p, q, sim) AS (
    FROM $product_similarity
), scores AS (
    SELECT c.business, c.client_no, s.p AS product, sum(sim * coalesce(x.x, 0)) / sum(sim) AS score
    FROM (SELECT DISTINCT business, client_no FROM x) c
    JOIN similarity s USING (business)
    LEFT JOIN x ON (x.business, x.client_no, x.product) = (c.business, c.client_no, s.q)
    GROUP BY ALL
)
SELECT business, client_no,
    row_number() OVER (PARTITION BY business, client_no ORDER BY round(score, 9) DESC, product)::INT
        AS position,
    product, score
FROM scores ANTI JOIN x USING (business, client_no, product)
QUALIFY position <= 3
