WITH exposed AS (
    SELECT if(started_at < TIMESTAMP '2025-09-03', 'ramp', 'full') AS phase, user_id, count(*) AS n,
        first(experiment_variant ORDER BY started_at, order_session_id) AS arm
    FROM {checkout_session_log}
    WHERE risk_band IN ('High', 'Very High') AND user_id IS NOT NULL AND experiment_variant IS NOT NULL
    GROUP BY ALL
)
SELECT phase, sum(n)::BIGINT AS sessions, count(*) AS users, count(*) FILTER (arm = 'Variant') AS variant_users,
    variant_users / users AS variant_share, if(phase = 'ramp', 0.05, 0.5)::DOUBLE AS planned_share,
    (variant_users - planned_share * users) / sqrt(users * planned_share * (1 - planned_share)) AS z_score
FROM exposed GROUP BY phase
