SELECT DISTINCT model, p AS threshold, count(*) OVER above AS flagged_orders, (sum(y) OVER above)::BIGINT AS flagged_rtos,
    sum(y) OVER above / count(*) OVER above AS "precision", sum(y) OVER above / greatest(sum(y) OVER whole, 1) AS recall,
    sum(1 - y) OVER above / greatest(sum(1 - y) OVER whole, 1) AS false_positive_rate
FROM {resolved_predictions}
WINDOW whole AS (PARTITION BY model), above AS (PARTITION BY model ORDER BY p DESC)
