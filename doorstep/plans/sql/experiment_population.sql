SELECT order_session_id, user_id, arm, started_at, experiment_day, in_readout, risk_band, intervention_type, completed,
    abandoned, net_profit_inr
FROM {enrolled_sessions}
