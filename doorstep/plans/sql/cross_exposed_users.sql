SELECT user_id, first_arm, min(event_time) FILTER (experiment_variant <> first_arm) AS crossed_at,
    count(DISTINCT order_session_id) FILTER (experiment_variant = 'Control') AS control_sessions,
    count(DISTINCT order_session_id) FILTER (experiment_variant = 'Variant') AS variant_sessions
FROM (
    SELECT *, first(experiment_variant) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS first_arm
    FROM checkout_events WHERE user_id IS NOT NULL AND experiment_variant IN ('Control', 'Variant')
)
GROUP BY user_id, first_arm HAVING crossed_at IS NOT NULL
