WITH messages AS (
    SELECT doc_id, if(toxic IN (0, 1), toxic, NULL) AS label, doc_id % 5 = 0 AS is_test, text
    FROM documents LEFT JOIN labels USING (doc_id)
), tokens AS (
    SELECT doc_id, label, is_test,
        unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS token
    FROM messages
), vocabulary AS (
    SELECT token, count(*) FILTER (label = 0) + 1 AS ham, count(*) FILTER (label = 1) + 1 AS spam
    FROM tokens WHERE NOT is_test AND label IS NOT NULL GROUP BY token
), evidence AS (
    SELECT doc_id, sum(ratio) AS total
    FROM tokens JOIN (
        SELECT token, ln((spam / sum(spam) OVER ()) / (ham / sum(ham) OVER ())) AS ratio
        FROM vocabulary) USING (token)
    GROUP BY doc_id
), classes AS (
    SELECT ln(nullif(sum(label), 0) / nullif(sum(1 - label), 0)) AS prior_odds
    FROM messages WHERE NOT is_test
)
SELECT doc_id, label, is_test, prior_odds + coalesce(total, 0) AS log_odds,
    (log_odds > 0)::INT AS predicted
FROM classes, messages LEFT JOIN evidence USING (doc_id)
