WITH pages AS (
    SELECT *, chr(1) || chr(2) || chr(3) AS held FROM $visible_pages
    QUALIFY row_number() OVER (
        PARTITION BY kind, target ORDER BY captured_at DESC, capture_id DESC) = 1
), anchors AS (
    SELECT kind, target, held, unnest(found) AS anchor, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract(body, '(?s)<div (id="insurers"|class="rate-now")>(.*?)</div>', 2)
            .regexp_extract_all('(?s)<a [^>]*href=.*?</a>') AS found
        FROM pages)
), links AS (
    SELECT *, regexp_extract(anchor, 'href="([^"]*)"', 1).translate(held, '<>&') AS href
    FROM anchors
), companies AS (
    SELECT target, arg_max(href, place) AS reviews_url FROM links
    WHERE kind = 'company' AND anchor NOT LIKE '% id="write-review"%' GROUP BY target
)
SELECT links.target AS index_url, place::INT AS position,
    regexp_replace(anchor, '<[^>]*>', '', 'g').translate(held, '<>&').trim(' ') AS company,
    href AS company_url, reviews_url,
    EXISTS (FROM pages WHERE kind = 'reviews' AND pages.target = reviews_url) AS is_captured
FROM links LEFT JOIN companies ON companies.target = href
WHERE kind = 'index'
