WITH contents (table_name, content) AS (
    SELECT 'ledger_entries', to_json(t) FROM ledger_entries t
    UNION ALL SELECT 'market_prices', to_json(t) FROM market_prices t
    UNION ALL SELECT 'social_captures', to_json([kind, target, body]) FROM social_captures
    UNION ALL SELECT 'card_payments', to_json(t)
        FROM (SELECT * EXCLUDE (payment_id) FROM card_payments) t
    UNION ALL SELECT 'vehicle_listings', to_json(t)
        FROM (SELECT * EXCLUDE (listing_id) FROM vehicle_listings) t
)
SELECT table_name, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows,
    total_rows - distinct_rows AS repeated_rows, max(copies) AS most_copies
FROM (SELECT table_name, count(*) AS copies FROM contents GROUP BY table_name, content)
GROUP BY table_name
