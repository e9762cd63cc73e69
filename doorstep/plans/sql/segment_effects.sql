WITH measured AS (
    SELECT s.user_id, arm, net_profit_inr AS x, risk_band, intervention_type, city_tier,
        CASE WHEN historical_orders <= 1 THEN 'New' WHEN historical_orders > 1 THEN 'Returning' END AS stage
    FROM {readout_sessions} AS s LEFT JOIN shopper_profiles USING (user_id) LEFT JOIN checkout_requests USING (order_session_id)
    WHERE net_profit_inr IS NOT NULL
), observations AS (
    SELECT *, unnest([['risk_band', risk_band], ['city_tier', city_tier], ['new_vs_returning_user', stage]]) AS cell FROM measured
    UNION ALL SELECT *, ['intervention_type', intervention_type] FROM measured WHERE arm = 'Variant'
    UNION ALL SELECT *, unnest((SELECT list(DISTINCT ['intervention_type', v.intervention_type]) FROM measured v WHERE v.arm = 'Variant'))
    FROM measured WHERE arm = 'Control'
)
SELECT cell[1] AS cut, cell[2] AS cut_value, coalesce(COLUMNS('_sessions$'), 0), control_mean, variant_mean, effect, ci_low,
    ci_high, true AS exploratory
FROM {clustered_effects}
