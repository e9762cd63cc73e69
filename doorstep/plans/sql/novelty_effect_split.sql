WITH clicked AS (
    SELECT DISTINCT order_session_id, 1 AS click FROM checkout_events WHERE event_name = 'friction_ui_interacted'
), measured AS (
    SELECT arm, user_id, experiment_day, unnest(['net_profit', 'abandonment', 'ui_interaction']) AS metric,
        unnest([net_profit_inr, abandoned::INTEGER, coalesce(click, 0)]) AS x
    FROM {readout_sessions} LEFT JOIN clicked USING (order_session_id)
), observations AS (
    SELECT ['full', metric] AS cell, * FROM measured
    UNION ALL SELECT ['post_novelty', metric], * FROM measured WHERE experiment_day >= 8
), cells AS (
    SELECT unnest([['full', metric], ['post_novelty', metric]]) AS cell
    FROM unnest(['net_profit', 'abandonment', 'ui_interaction']) AS metrics (metric)
)
SELECT cell[1] AS period, cell[2] AS metric, coalesce(COLUMNS('_sessions$'), 0), control_mean, variant_mean, effect, ci_low, ci_high
FROM cells LEFT JOIN {clustered_effects} USING (cell)
