WITH events AS {typed_events}, notices AS (
    SELECT order_session_id, last(intervention_type ORDER BY event_time, event_id) AS shown_intervention, true AS shown
    FROM events e
    WHERE event_name = 'friction_ui_shown' AND event_time <= (
        SELECT min(event_time) FROM events WHERE order_session_id = e.order_session_id AND event_name = 'checkout_completed'
    )
    GROUP BY order_session_id
)
SELECT order_session_id, user_id, order_id, fee_charged_inr, shown_intervention,
    CASE WHEN shown IS NULL THEN 'not_shown' WHEN shown_intervention IS NULL THEN 'unreadable'
        WHEN excess > 0 THEN 'above_shown' ELSE 'disclosed' END AS disclosure,
    if(disclosure = 'unreadable', NULL, greatest(excess, 0)) AS undisclosed_inr
FROM (
    SELECT *, fee_charged_inr - CASE shown_intervention WHEN 'Fee_20_COD' THEN 20 WHEN 'Fee_50_COD' THEN 50 ELSE 0 END AS excess
    FROM {checkout_session_log} LEFT JOIN notices USING (order_session_id) WHERE fee_charged_inr > 0
)
