SELECT listing_id, age_range, ends[1]::DOUBLE AS range_start, ends[2]::DOUBLE AS range_end,
    (range_start + range_end) / 2 AS midpoint
FROM (
    SELECT *, if(regexp_full_match(age_range, ' *[0-9]+(\.[0-9]+)? *- *[0-9]+(\.[0-9]+)? *'),
        string_split(age_range, '-'), NULL) AS ends
    FROM vehicle_listings)
