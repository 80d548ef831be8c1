WITH listings AS (
    SELECT maker, body_type, count(*) OVER (PARTITION BY maker, body_type) AS n
    FROM vehicle_listings WHERE maker IS NOT NULL AND body_type IS NOT NULL
), guessed AS (
    SELECT body_type, first(body_type) OVER (PARTITION BY maker ORDER BY n DESC, body_type) AS guess
    FROM listings
), classes AS (
    SELECT class_name, count(*) FILTER (body_type = class_name) AS support,
        count(*) FILTER (guess = class_name) AS predicted,
        count(*) FILTER (body_type = class_name AND guess = class_name) AS correct,
        if(predicted = 0, 0, correct / predicted) AS precision, correct / support AS recall,
        2 * correct / (predicted + support) AS f1
    FROM guessed, (SELECT DISTINCT body_type AS class_name FROM listings) GROUP BY class_name
), totals AS (
    SELECT 'all', sum(support)::BIGINT AS total, sum(predicted)::BIGINT, sum(correct)::BIGINT AS hits
    FROM classes
)
SELECT 'class' AS scope, * FROM classes
UNION ALL
SELECT 'micro', *, hits / total, hits / total, hits / total FROM totals
UNION ALL
SELECT 'macro', * FROM totals, (SELECT avg(precision), avg(recall), avg(f1) FROM classes)
UNION ALL
SELECT 'weighted', * FROM totals, (
    SELECT weighted_avg(precision, support), weighted_avg(recall, support), weighted_avg(f1, support)
    FROM classes)
