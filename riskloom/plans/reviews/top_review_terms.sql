WITH used AS (
    SELECT sentiment_code, unnest(string_split(normalized_review, ' ')) AS term
    FROM $review_word_analysis JOIN $review_sentiment_scores USING (capture_id, serial)
), counts AS (
    SELECT review_group, term, count(*) AS occurrences
    FROM used JOIN (VALUES ('all', NULL), ('negative', 1), ('positive', 3)) g(review_group, code)
        ON code IS NULL OR code = sentiment_code
    WHERE term <> '' GROUP BY ALL
)
SELECT review_group,
    row_number() OVER (PARTITION BY review_group ORDER BY occurrences DESC, term)::INT AS position,
    term, occurrences
FROM counts QUALIFY position <= 200
