WITH checkout_events AS (SELECT * FROM main.checkout_events WHERE received_at < '2025-09-03'),
sessions AS {enrolled_sessions}, units AS (
    SELECT 'abandonment' AS guardrail, arm, abandoned AS hit FROM sessions
    UNION ALL
    SELECT 'uninstall', arm, count(signal_id) > 0
    FROM sessions r LEFT JOIN (SELECT * FROM app_signals WHERE signal_type = 'uninstall' AND signal_time < '2025-09-03') s
        ON s.user_id = r.user_id AND signal_time BETWEEN started_at AND started_at + INTERVAL 168 HOURS
    GROUP BY r.user_id, arm
    UNION ALL
    SELECT 'fee_contact', arm, count(ticket_id) > 0
    FROM sessions r LEFT JOIN (SELECT * FROM support_tickets WHERE topic = 'cod_fee' AND opened_at < '2025-09-03') t
        ON t.user_id = r.user_id AND opened_at >= started_at
    GROUP BY r.user_id, arm
), compared AS {compared_guardrails}
SELECT *, CASE WHEN min(least(control_units, variant_units)) OVER () = 0 THEN 'NO_DATA'
    WHEN bool_or(breached) OVER () THEN 'HOLD' ELSE 'WIDEN' END AS gate
FROM compared
