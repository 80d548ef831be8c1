WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(1024 * c::DOUBLE)::BIGINT FOR c IN embedding] AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([c FOR c IN embedding IF isfinite(c)]) = 64
), centroids AS (
    SELECT 0 AS round, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster, x AS centre
    FROM vectors QUALIFY cluster < 8
    UNION ALL (
        WITH nearest AS (
            SELECT x, cluster FROM vectors, centroids
            QUALIFY row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum([(x[i] - centre[i]) * (x[i] - centre[i]) FOR i IN range(1, 65)]), cluster
            ) = 1
        ), sums AS (
            SELECT cluster, i, sum(x[i]) AS total, count(*) AS n
            FROM nearest, range(1, 65) dimensions(i) GROUP BY ALL
        ), means AS (
            SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS mean
            FROM sums GROUP BY ALL
        )
        SELECT round + 1, cluster, coalesce(mean, centre)
        FROM centroids LEFT JOIN means USING (cluster) WHERE round < 10
    )
), assigned AS (
    SELECT vec_id, cluster, centre,
        list_sum([(x[i] - centre[i]) * (x[i] - centre[i]) FOR i IN range(1, 65)]) AS distance
    FROM vectors, centroids WHERE round = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned
