WITH endings AS (
    SELECT event_time::DATE AS event_day, experiment_variant = 'Variant' AS treated, order_session_id,
        bool_and(event_name = 'checkout_abandoned') AS lost
    FROM checkout_events
    WHERE event_name IN ('checkout_completed', 'checkout_abandoned') AND order_session_id IS NOT NULL
        AND risk_band IN ('High', 'Very High') AND experiment_variant IN ('Control', 'Variant')
    GROUP BY ALL
)
SELECT event_day, count(*) FILTER (NOT treated) AS control_sessions, count(*) FILTER (NOT treated AND lost) AS control_abandoned,
    count(*) FILTER (treated) AS variant_sessions, count(*) FILTER (treated AND lost) AS variant_abandoned,
    100 * (variant_abandoned * control_sessions - control_abandoned * variant_sessions)
        / nullif(variant_sessions * control_sessions, 0) AS difference_pp,
    coalesce(difference_pp >= 5, false) AS emergency_stop
FROM endings GROUP BY event_day
