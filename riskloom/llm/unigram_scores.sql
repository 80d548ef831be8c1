-- Each document's log10 probability if its tokens were independent. A space stands for the end.
WITH texts AS (
    SELECT doc_id,
        -- CRC-32 bit by bit; 3988292384 is its reflected polynomial.
        xor(4294967295, list_reduce(
            [4294967295] || flatten([
                [ascii(digit) >> place & 1 FOR place IN range(8)]
                FOR digit IN string_split(doc_id::VARCHAR, '')
            ]),
            lambda crc, own: xor(crc >> 1, (xor(crc, own) & 1) * 3988292384)
        )) % 10 = 0 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS size FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    fsum(log10((coalesce(c, 0) + 1e-1) / (train_tokens + 1e-1 * (size + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
