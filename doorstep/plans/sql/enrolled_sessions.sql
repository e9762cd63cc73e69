-- Shared step: the eligible sessions with all their logged values, their user's arm and their day.
SELECT *, first(experiment_variant) OVER (PARTITION BY user_id ORDER BY started_at, order_session_id) AS arm,
    (started_at::DATE - DATE '2025-09-01' + 1)::INTEGER AS experiment_day, experiment_day >= 3 AS in_readout
FROM {session_profits}
WHERE risk_band IN ('High', 'Very High') AND user_id IS NOT NULL AND experiment_variant IN ('Control', 'Variant')
