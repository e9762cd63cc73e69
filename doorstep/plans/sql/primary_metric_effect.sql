WITH observations AS (SELECT 'all' AS cell, arm, user_id, net_profit_inr AS x FROM {readout_sessions})
SELECT coalesce(COLUMNS('_sessions$|_users$'), 0), control_mean, variant_mean, effect, std_error, ci_low, ci_high,
    effect / nullif(abs(control_mean), 0) AS relative_lift
FROM (SELECT 'all' AS cell) LEFT JOIN {clustered_effects} USING (cell)
