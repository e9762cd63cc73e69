WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS midrank,
        avg(y) OVER (PARTITION BY model ORDER BY p DESC) AS precision_here
    FROM {resolved_predictions}
)
SELECT model, count(*) AS orders, sum(y)::BIGINT AS rto_count,
    (sum(y * midrank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
    avg(precision_here) FILTER (y = 1) AS pr_auc, coalesce(avg(y) FILTER (p >= 0.5), 0) AS "precision",
    coalesce(avg((p >= 0.5)::INTEGER) FILTER (y = 1), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, avg((p - y) ** 2) AS brier_score
FROM ranked GROUP BY model
