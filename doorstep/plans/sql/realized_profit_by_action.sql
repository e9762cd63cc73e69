SELECT intervention_type, risk_band, count(*) AS sessions, count(net_profit_inr) AS measured_sessions,
    count(*) FILTER (completed) AS completed_orders, count(*) FILTER (completed AND outcome = 'RTO') AS rto_count,
    coalesce(sum(net_profit_inr), 0) AS total_profit_inr, avg(net_profit_inr) AS profit_per_session_inr
FROM {session_profits} GROUP BY intervention_type, risk_band
