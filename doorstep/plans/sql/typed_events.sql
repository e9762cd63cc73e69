-- Shared step: every event once, with each payload property that is of its documented type.
WITH documents AS (
    SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS j
    FROM (SELECT DISTINCT * FROM checkout_events)
), members AS (
    SELECT *, [key FOR key IN json_keys(j) IF json_type(j, key) = 'VARCHAR'] AS texts,
        [key FOR key IN json_keys(j) IF json_type(j, key) IN ('BIGINT', 'UBIGINT')] AS integers,
        [key FOR key IN json_keys(j) IF json_type(j, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')] AS numbers,
        [key FOR key IN json_keys(j) IF json_type(j, key) = 'BOOLEAN'] AS flags,
        [key FOR key IN json_keys(j) IF json_structure(json_extract(j, key))::VARCHAR IN ('["VARCHAR"]', '["NULL"]')] AS lists
    FROM documents
)
SELECT * EXCLUDE (j, texts, integers, numbers, flags, lists), json_type(j) = 'OBJECT' AS readable,
    if(event_name = 'rto_risk_scored' AND 'model_version' IN texts, j ->> 'model_version', NULL) AS model_version,
    if(event_name = 'rto_risk_scored' AND 'latency_ms' IN integers, try_cast(j ->> 'latency_ms' AS BIGINT), NULL) AS latency_ms,
    if(event_name = 'rto_risk_scored' AND 'top_risk_factors' IN lists, j ->> '$.top_risk_factors[*]', NULL) AS top_risk_factors,
    if(event_name IN ('intervention_assigned', 'friction_ui_shown') AND 'intervention_type' IN texts,
        j ->> 'intervention_type', NULL) AS intervention_type,
    if(event_name = 'intervention_assigned' AND 'fee_amount' IN integers,
        try_cast(j ->> 'fee_amount' AS BIGINT), NULL) AS fee_amount,
    if(event_name = 'intervention_assigned' AND 'guardrail_triggered' IN flags,
        try_cast(j ->> 'guardrail_triggered' AS BOOLEAN), NULL) AS guardrail_triggered,
    if(event_name = 'intervention_assigned' AND 'expected_profit_delta' IN numbers,
        try_cast(j ->> 'expected_profit_delta' AS DOUBLE), NULL) AS expected_profit_delta,
    if(event_name = 'friction_ui_shown' AND 'payment_options_shown' IN lists,
        j ->> '$.payment_options_shown[*]', NULL) AS payment_options_shown,
    if(event_name = 'friction_ui_interacted' AND 'interaction_type' IN texts, j ->> 'interaction_type', NULL) AS interaction_type,
    if(event_name = 'payment_method_selected' AND 'payment_method' IN texts, j ->> 'payment_method', NULL) AS payment_method,
    if(event_name = 'payment_method_selected' AND 'switched_from_default' IN flags,
        try_cast(j ->> 'switched_from_default' AS BOOLEAN), NULL) AS switched_from_default,
    if(event_name = 'checkout_completed' AND 'order_id' IN texts, j ->> 'order_id', NULL) AS order_id,
    if(event_name = 'checkout_completed' AND 'order_value_inr' IN integers,
        try_cast(j ->> 'order_value_inr' AS BIGINT), NULL) AS order_value_inr,
    if(event_name = 'checkout_completed' AND 'fee_charged_inr' IN integers,
        try_cast(j ->> 'fee_charged_inr' AS BIGINT), NULL) AS fee_charged_inr,
    if(event_name = 'checkout_completed' AND 'final_payment_method' IN texts,
        j ->> 'final_payment_method', NULL) AS final_payment_method,
    if(event_name = 'checkout_abandoned' AND 'abandonment_step' IN texts, j ->> 'abandonment_step', NULL) AS abandonment_step,
    if(event_name = 'checkout_abandoned' AND 'time_on_step_ms' IN integers,
        try_cast(j ->> 'time_on_step_ms' AS BIGINT), NULL) AS time_on_step_ms,
    if(event_name = 'order_delivery_outcome' AND 'outcome' IN texts, j ->> 'outcome', NULL) AS outcome,
    if(event_name = 'order_delivery_outcome' AND 'rto_reason_code' IN texts, j ->> 'rto_reason_code', NULL) AS rto_reason_code,
    if(event_name = 'order_delivery_outcome' AND 'delivery_attempts' IN integers,
        try_cast(j ->> 'delivery_attempts' AS INTEGER), NULL) AS delivery_attempts,
    if(event_name = 'fee_refund_issued' AND 'refund_reason' IN texts, j ->> 'refund_reason', NULL) AS refund_reason,
    if(event_name = 'fee_refund_issued' AND 'refund_amount_inr' IN integers,
        try_cast(j ->> 'refund_amount_inr' AS BIGINT), NULL) AS refund_amount_inr,
    event_name IN (
        'rto_risk_scored', 'intervention_assigned', 'friction_ui_shown', 'friction_ui_interacted', 'payment_method_selected',
        'checkout_completed', 'checkout_abandoned', 'order_delivery_outcome', 'fee_refund_issued'
    ) AS known_type
FROM members
