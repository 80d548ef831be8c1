WITH campaigns AS (
    SELECT campaign_id, campaign_type,
        try_strptime(regexp_extract(start_text, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE AS start_date,
        try_strptime(regexp_extract(end_text, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE AS end_date
    FROM coupon_campaigns
), bought AS (
    SELECT customer_id, coupon_id, count(DISTINCT sale_date) AS days
    FROM $coupon_transactions GROUP BY ALL
)
SELECT offers.*, campaign_type, start_date, end_date, (end_date - start_date)::INT AS campaign_days,
    campaign_days / 7 AS campaign_weeks, campaign_days / 30.436875::DOUBLE AS campaign_months,
    coalesce(days, 0) AS days_bought, habits.* EXCLUDE (customer_id),
    coalesce(age_range, 'Other') AS age_range, coalesce(marital_status, 'Other') AS marital_status,
    coalesce(rented, 0) AS rented, coalesce(family_size, 'Other') AS family_size,
    coalesce(no_of_children, 'Other') AS no_of_children,
    coalesce(income_bracket, 0) AS income_bracket
FROM coupon_offers offers
LEFT JOIN campaigns USING (campaign_id)
LEFT JOIN bought USING (customer_id, coupon_id)
LEFT JOIN $coupon_customer_features habits USING (customer_id)
LEFT JOIN customer_demographics USING (customer_id)
