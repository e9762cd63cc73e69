WITH typed AS {typed_events}
SELECT d.event_id AS decision_event_id, o.event_id AS outcome_event_id, d.order_session_id, d.event_time AS decided_at,
    d.risk_score, d.intervention_type, o.event_time AS resolved_at, o.outcome
FROM typed d LEFT JOIN (SELECT * FROM typed WHERE event_name = 'order_delivery_outcome') o
    ON o.order_session_id = d.order_session_id AND o.event_time BETWEEN d.event_time AND d.event_time + INTERVAL 720 HOURS
WHERE d.event_name = 'intervention_assigned' AND d.order_session_id IS NOT NULL
