WITH first_scores AS (
    SELECT order_session_id, any_value(risk_score ORDER BY event_time, event_id) AS risk_score
    FROM checkout_events WHERE event_name = 'rto_risk_scored' GROUP BY order_session_id
), candidates AS (
    SELECT *, risk_score / 100 AS rto_prob
    FROM {gated_requests} LEFT JOIN first_scores USING (order_session_id) LEFT JOIN {valued_profiles} USING (user_id)
)
SELECT order_session_id, risk_score,
    CASE WHEN risk_score IS NULL THEN 'no_score' WHEN NOT supported THEN 'unsupported_app'
        WHEN previous_cod_rtos >= 3 AND risk_score > 70 THEN 'repeat_refuser' WHEN risk_score <= 45 THEN 'low_risk'
        WHEN coalesce(historical_orders, 0) <= 1 THEN 'new_user' ELSE 'best_profit' END AS decision_rule,
    CASE decision_rule WHEN 'repeat_refuser' THEN 'COD_Restriction' WHEN 'new_user' THEN 'Prepaid_Incentive'
        WHEN 'best_profit' THEN coalesce(best, 'No_Friction') ELSE 'No_Friction' END AS intervention_type,
    decision_rule = 'repeat_refuser' AS needs_review
FROM candidates LEFT JOIN {best_checkout_actions} USING (order_session_id)
