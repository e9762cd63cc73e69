SELECT order_session_id, min(event_time) AS started_at,
    any_value(user_id ORDER BY step) AS user_id, any_value(risk_score ORDER BY step) AS risk_score,
    any_value(risk_band ORDER BY step) AS risk_band, any_value(experiment_variant ORDER BY step) AS experiment_variant,
    last(intervention_type ORDER BY step) FILTER (event_name = 'intervention_assigned') AS intervention_type,
    bool_or(event_name = 'checkout_completed') AS completed,
    bool_or(event_name = 'checkout_abandoned') AND NOT completed AS abandoned,
    first(order_id ORDER BY step) FILTER (event_name = 'checkout_completed') AS order_id,
    first(order_value_inr ORDER BY step) FILTER (event_name = 'checkout_completed') AS order_value_inr,
    first(fee_charged_inr ORDER BY step) FILTER (event_name = 'checkout_completed') AS fee_charged_inr,
    first(final_payment_method ORDER BY step) FILTER (event_name = 'checkout_completed') AS final_payment_method,
    last(outcome ORDER BY step) FILTER (event_name = 'order_delivery_outcome') AS outcome,
    last(rto_reason_code ORDER BY step) FILTER (event_name = 'order_delivery_outcome') AS rto_reason_code,
    coalesce(sum(refund_amount_inr), 0)::BIGINT AS refunded_inr
FROM (SELECT *, row_number() OVER (PARTITION BY order_session_id ORDER BY event_time, event_id) AS step FROM {typed_events})
WHERE order_session_id IS NOT NULL
GROUP BY order_session_id
