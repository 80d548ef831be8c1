WITH lists AS (
    FROM lookups WHERE lang = 'E'
), reviews AS (
    FROM $review_words WHERE is_first
), reduced AS (
    SELECT capture_id, serial, placed.place, coalesce(long_desc, word) AS base
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM reviews) placed
    LEFT JOIN lists ON list_name = 'lemma' AND item = word
    WHERE word NOT IN (SELECT item FROM lists WHERE list_name = 'stop') AND length(base) > 1
), scored AS (
    SELECT reduced.*, coalesce(weight / sqrt(weight * weight + 15), 0) AS score
    FROM reduced LEFT JOIN lists ON list_name = 'valence' AND item = base
)
SELECT capture_id, serial, company,
    coalesce(string_agg(base, ' ' ORDER BY place), '') AS normalized_review,
    coalesce(first(base ORDER BY score, place DESC) FILTER (score < 0), '') AS negative_word,
    coalesce(last(base ORDER BY score, place) FILTER (score BETWEEN 0 AND 0.4), '') AS neutral_word,
    coalesce(last(base ORDER BY score, place) FILTER (score > 0.4), '') AS positive_word
FROM reviews LEFT JOIN scored USING (capture_id, serial)
GROUP BY ALL
