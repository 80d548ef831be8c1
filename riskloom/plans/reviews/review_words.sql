-- Every review of at least four words, repeated texts included.
SELECT *,
    row_number() OVER (PARTITION BY review ORDER BY capture_id, serial) = 1 AS is_first
FROM (
    SELECT *, regexp_replace(review, '@[A-Za-z0-9_:]+', '', 'g').regexp_replace('^[RT]+', '')
        .regexp_replace('https?://[A-Za-z0-9./]+', '', 'g').regexp_replace('[^a-zA-Z]', ' ', 'g')
        .lower().string_split(' ').list_filter(lambda word: length(word) > 2) AS words
    FROM $review_feed)
WHERE len(words) >= 4
