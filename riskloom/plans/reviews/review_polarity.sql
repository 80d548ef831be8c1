-- The polarity of every review of at least four words, repeated texts included.
WITH lists AS (
    FROM lookups WHERE lang = 'E'
), placed AS (
    SELECT capture_id, serial, company, is_first, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM $review_words
), looked_up AS (
    SELECT placed.*, nullif(v.weight, 0) AS v0, coalesce(b.weight, 0) AS boost,
        if(n.item IS NULL, 1, -0.74)::DOUBLE AS flip
    FROM placed
    LEFT JOIN lists v ON v.list_name = 'valence' AND v.item = word
    LEFT JOIN lists b ON b.list_name = 'booster' AND b.item = word
    LEFT JOIN lists n ON n.list_name = 'negator' AND n.item = word
), in_context AS (
    SELECT *, min(place) FILTER (word = 'but') OVER (PARTITION BY capture_id, serial) AS turn,
        lag(boost, 1, 0) OVER w AS b1, lag(flip, 1, 1) OVER w AS f1,
        lag(boost, 2, 0) OVER w * 0.95 AS b2, lag(flip, 2, 1) OVER w AS f2,
        lag(boost, 3, 0) OVER w * 0.9 AS b3, lag(flip, 3, 1) OVER w AS f3
    FROM looked_up WINDOW w AS (PARTITION BY capture_id, serial ORDER BY place)
), valued AS (
    SELECT *, if(v0 < 0, v0 - b1, v0 + b1) * f1 AS v1, if(v1 < 0, v1 - b2, v1 + b2) * f2 AS v2,
        if(v2 < 0, v2 - b3, v2 + b3) * f3 AS v3,
        coalesce(v3, 0) * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1 END AS v
    FROM in_context
), sums AS (
    SELECT capture_id, serial, company, is_first, sum(v ORDER BY place) AS s,
        sum(if(v > 0, v + 1, 0)) AS p, sum(if(v < 0, 1 - v, 0)) AS n, count(*) FILTER (v = 0) AS z
    FROM valued GROUP BY ALL
)
SELECT capture_id, serial, company, round(s / sqrt(s * s + 15), 4) AS compound,
    p / (p + n + z) AS positive, n / (p + n + z) AS negative, z / (p + n + z) AS neutral,
    CASE WHEN compound < 0 THEN 1 WHEN compound <= 0.4 THEN 2 ELSE 3 END AS sentiment_code, is_first
FROM sums
