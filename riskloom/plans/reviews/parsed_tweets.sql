WITH tweets AS MATERIALIZED (
    SELECT DISTINCT * FROM social_captures
    WHERE kind = 'tweet' AND if(json_valid(body), json_type(body), NULL) = 'OBJECT'
)
SELECT capture_id, 1 AS serial, 'Twitter' AS source, body ->> 'source' AS tweet_source,
    long_desc AS company, body ->> 'created_at' AS review_date,
    body -> 'user' ->> 'location' AS user_location, body ->> 'text' AS review, captured_at
FROM tweets
LEFT JOIN lookups ON list_name = 'handle' AND lang = 'E' AND item = replace(target, '@', '')
