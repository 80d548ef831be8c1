-- Each vector's exact squared distance from the mean, times the square of the number of vectors.
WITH cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
        floor(64 * unnest(embedding)::DOUBLE)::BIGINT + 1000000 AS x
    FROM embeddings
    WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
), sums AS (
    SELECT dimension, count(*) AS n, sum(x) AS total FROM cells GROUP BY ALL
)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM cells JOIN sums USING (dimension) GROUP BY ALL
