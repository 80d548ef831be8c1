SELECT * EXCLUDE (is_first) FROM $review_polarity WHERE is_first
