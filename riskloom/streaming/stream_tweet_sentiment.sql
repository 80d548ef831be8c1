SELECT coalesce(tweets.company, 'Unknown') AS company, captured_at::DATE AS capture_date,
    count(*) AS tweets, count(*) FILTER (sentiment_code = 1) AS negative,
    count(*) FILTER (sentiment_code = 2) AS neutral, count(*) FILTER (sentiment_code = 3) AS positive,
    avg(compound) AS mean_compound
FROM $parsed_tweets tweets JOIN $review_polarity USING (capture_id)
GROUP BY 1, 2
