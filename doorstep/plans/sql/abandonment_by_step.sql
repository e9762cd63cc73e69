WITH exits AS (
    SELECT order_session_id, abandonment_step, time_on_step_ms FROM {typed_events} WHERE event_name = 'checkout_abandoned'
    QUALIFY row_number() OVER (PARTITION BY order_session_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT intervention_type, abandonment_step, count(*) AS abandoned_sessions, count(*) / max(treated) AS share_of_sessions,
    quantile_cont(time_on_step_ms, 0.5) AS median_time_on_step_ms
FROM (SELECT *, count(*) OVER (PARTITION BY intervention_type) AS treated FROM {checkout_session_log})
JOIN exits USING (order_session_id)
WHERE abandoned GROUP BY intervention_type, abandonment_step
