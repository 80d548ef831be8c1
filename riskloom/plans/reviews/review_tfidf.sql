WITH reviews AS (
    FROM $review_words WHERE is_first
), counts AS (
    SELECT capture_id, serial, term, count(*) AS term_count,
        count(*) OVER (PARTITION BY term) AS doc_freq
    FROM (SELECT *, unnest(words) AS term FROM reviews) GROUP BY capture_id, serial, term
), weighted AS (
    SELECT *, term_count * (ln((1 + (SELECT count(*) FROM reviews)) / (1 + doc_freq)) + 1) AS raw
    FROM counts WHERE doc_freq >= 10
)
SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY capture_id, serial)) AS weight
FROM weighted
