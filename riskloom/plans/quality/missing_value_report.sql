WITH cells AS (
    SELECT 'client_master' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM client_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'policy_headers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM policy_headers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ledger_entries', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger_entries)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicle_listings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicle_listings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_count,
        null_count / total_rows AS null_ratio,
        count(cell) FILTER (CASE
            WHEN ends_with(column_name, '_date') THEN REAL_DATE(number) IS NULL
            WHEN column_name IN ('wheelbase', 'width', 'curb_weight', 'engine_size', 'horsepower',
                'fuel_economy', 'price') THEN cell::DOUBLE = 0
            ELSE trim(cell, ' ') = '' END) AS placeholders
    FROM (SELECT *, try_cast(cell AS BIGINT) AS number FROM cells)
    GROUP BY table_name, column_name
)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name)::INT
    AS position
FROM counts
