SELECT * EXCLUDE (captured_at) FROM $parsed_tweets
UNION ALL BY NAME
SELECT *, 'Web' AS source, 'Not Applicable' AS tweet_source FROM $web_reviews
