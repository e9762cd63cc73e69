-- Shared step: the arms compared within each "cell" of the enclosing query's table "observations" (cell, arm, user_id, x).
WITH per_user AS (
    SELECT cell, arm, sum(x) AS s, count(*) AS n, sum(sum(x)) OVER whole / sum(count(*)) OVER whole AS r
    FROM observations WHERE x IS NOT NULL GROUP BY cell, arm, user_id WINDOW whole AS (PARTITION BY cell, arm)
), per_arm AS (
    SELECT cell, arm = 'Variant' AS treated, sum(n)::BIGINT AS sessions, count(*) AS k, max(r) AS mean,
        k / nullif(k - 1, 0) * sum((s - r * n) ** 2) / sum(n) ** 2 AS variance
    FROM per_user GROUP BY cell, arm
)
SELECT cell, max(sessions) FILTER (NOT treated) AS control_sessions, max(sessions) FILTER (treated) AS variant_sessions,
    max(k) FILTER (NOT treated) AS control_users, max(k) FILTER (treated) AS variant_users,
    max(mean) FILTER (NOT treated) AS control_mean, max(mean) FILTER (treated) AS variant_mean,
    variant_mean - control_mean AS effect, if(count(variance) = 2, sqrt(sum(variance)), NULL) AS std_error,
    effect - 1.96 * std_error AS ci_low, effect + 1.96 * std_error AS ci_high
FROM per_arm GROUP BY cell
