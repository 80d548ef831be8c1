WITH points AS (
    SELECT DISTINCT v4 AS threshold,
        sum(is_fraud) OVER (ORDER BY v4 DESC)::BIGINT AS tp,
        sum(1 - is_fraud) OVER (ORDER BY v4 DESC)::BIGINT AS fp
    FROM card_payments WHERE is_fraud IN (0, 1)
), rates AS (
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
        tp / (tp + fp) AS precision
    FROM points
), steps AS (
    SELECT *, lag(tpr, 1, 0) OVER w AS last_tpr, lag(fpr, 1, 0) OVER w AS last_fpr
    FROM rates WINDOW w AS (ORDER BY threshold DESC)
)
SELECT * EXCLUDE (last_tpr, last_fpr),
    sum((fpr - last_fpr) * (tpr + last_tpr) / 2) OVER () AS auc,
    sum((tpr - last_tpr) * precision) OVER () AS average_precision
FROM steps
