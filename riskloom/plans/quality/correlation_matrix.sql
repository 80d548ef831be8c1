SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pairs,
    nullif(corr(a.x, b.x), 'NaN') AS correlation,
    coalesce(column_b = 'price' AND column_a <> 'price' AND abs(correlation) > 0.1, false)
        AS relevant
FROM $listing_numbers a JOIN $listing_numbers b USING (listing_id)
GROUP BY column_a, column_b
