WITH candidates AS (
    SELECT order_session_id, arm, intervention_type, r.order_value_inr, risk_score / 100 AS rto_prob, high_ltv
    FROM {enrolled_sessions} LEFT JOIN {valued_profiles} USING (user_id) LEFT JOIN checkout_requests r USING (order_session_id)
)
SELECT order_session_id, arm, if(arm = 'Variant', coalesce(best, 'No_Friction'), 'No_Friction') AS planned_intervention,
    intervention_type AS logged_intervention, planned_intervention IS NOT DISTINCT FROM intervention_type AS as_planned
FROM candidates LEFT JOIN {best_checkout_actions} USING (order_session_id)
