SELECT payment_id, elapsed_seconds / 3600 AS elapsed_hours, amount, log_odds
FROM card_payments JOIN $fraud_naive_bayes USING (payment_id)
WHERE log_odds > 0
