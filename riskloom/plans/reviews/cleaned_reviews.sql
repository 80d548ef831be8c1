SELECT capture_id, serial, company, array_to_string(words, ' ') AS review_clean,
    length(review_clean)::INT AS n_chars, len(words)::INT AS n_words
FROM $review_words WHERE is_first
