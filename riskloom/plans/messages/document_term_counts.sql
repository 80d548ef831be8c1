SELECT doc_id, term, count(*) AS term_count
FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]')) AS term FROM documents)
WHERE length(term) >= 2
GROUP BY ALL
