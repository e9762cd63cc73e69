SELECT risk_band, count(*) AS decisions, count(*) FILTER (guardrail_triggered) AS triggered, triggered / decisions AS trigger_rate,
    count(*) FILTER (high_ltv) AS high_ltv_decisions,
    count(*) FILTER (high_ltv AND intervention_type IN ('Fee_50_COD', 'COD_Restriction')) AS breaches,
    count(DISTINCT user_id) FILTER (high_ltv AND intervention_type IN ('Fee_50_COD', 'COD_Restriction')) AS breached_users
FROM {typed_events} LEFT JOIN {valued_profiles} USING (user_id)
WHERE event_name = 'intervention_assigned' GROUP BY risk_band
