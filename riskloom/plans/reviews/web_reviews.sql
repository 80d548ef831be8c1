WITH pages AS (
    SELECT capture_id,
        regexp_extract_all(body, '(?s)<h1>(.*?)</h1>', 1)[1] AS heading,
        regexp_extract_all(body, '(?s)<div class="rater-info">(.*?)</div>', 1)
            .list_filter(lambda b: len(list_distinct(regexp_extract_all(b, '[0-9]'))) > 2)
            .list_transform(lambda b:
                [p FOR p IN regexp_split_to_array(b, '<[^>]*>') IF regexp_matches(p, '\S')])
            AS raters,
        regexp_extract_all(body, '(?s)<div class="([^"]* )?review-text( [^"]*)?">(.*?)</div>', 3)
            .array_to_string('').regexp_extract_all('(?s)<p>(.*?)</p>', 1) AS paragraphs
    FROM $visible_pages WHERE kind = 'reviews'
), numbered AS (
    SELECT *, generate_subscripts(paragraphs, 1)::INT AS serial, chr(1) || chr(2) || chr(3) AS held
    FROM pages
)
SELECT capture_id, serial,
    translate(heading, held, '<>&').replace('Reviews & Rating', '').trim(' ') AS company,
    translate(raters[serial][2], held, '<>&').trim(' ') AS review_date,
    translate(raters[serial][1], held, '<>&').trim(' ') AS user_location,
    regexp_replace(paragraphs[serial], '<[^>]*>', '', 'g').translate(held, '<>&') AS review
FROM numbered
