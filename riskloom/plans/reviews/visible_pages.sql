-- Pages without comments and scripts. Entities are decoded, except that angle brackets and the
-- ampersand become the control characters 1 to 3 until the tags have been dealt with.
SELECT DISTINCT * REPLACE (
    regexp_replace(body, '(?s)<!--.*?-->|<script.*?</script>', '', 'g')
        .replace('&quot;', '"').replace('&#39;', '''')
        .replace('&eacute;', 'é').replace('&nbsp;', chr(160))
        .replace('&lt;', chr(1)).replace('&gt;', chr(2)).replace('&amp;', chr(3)) AS body)
FROM social_captures WHERE kind <> 'tweet' AND body IS NOT NULL
