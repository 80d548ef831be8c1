SELECT payment_id, is_fraud, feature, x, try_cast(feature[2:] AS INT) AS number
FROM (SELECT * REPLACE (elapsed_seconds::DOUBLE AS elapsed_seconds) FROM card_payments)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (payment_id, is_fraud))))
